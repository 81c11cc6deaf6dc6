"""Balanced sharding that co-locates linked documents, using balanced label propagation.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs" (2013). Linked documents start evenly distributed. Each pass proposes moving them to the
shard that holds most of their neighbours, and a quota per shard pair accepts the best moves that
keep every shard within capacity. Unlinked documents are then assigned to equalize shard sizes.

Uses only the DataFrame API. Only per-shard and per-shard-pair totals are collected to the driver.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    crc32,
    first,
    floor,
    from_json,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from linepulse.llm.frames import (
    document_key,
    skew_join,
    temp_column_name,
    with_prefix_sum,
)
from linepulse.storage import materialize, materialize_step


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    passes: int = 10,
    slack: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a manifest of ``document``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per row.

    ``document`` is the row's key, with its id in ``document.id``. ``size`` is the text's UTF-8 byte
    length plus one, and slots are consecutive from 0 within each shard. Documents with identical
    texts are linked; ``links`` may add id pairs, such as hyperlinks, in its first two columns.
    If linked documents leave no spare capacity, a shard may exceed the mean size by ``slack``.

    Null text is treated as empty. Every row gets its own slot, including duplicates and null ids.
    Links to unknown or null ids are ignored. A document keeps its shard on a tie, and a group
    larger than a shard is split. Empty input returns an empty manifest; extra columns are
    ignored. The manifest is deterministic for the same input files and settings.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = coalesce(col(text_column), lit("")).cast("binary")
    doc_metadata = docs.select(
        monotonically_increasing_id().alias("node"),
        document_key(id_column, text_column).alias("document"),
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("content"),
    )

    def build_manifest() -> DataFrame:
        nodes = materialize(doc_metadata, "nodes")
        edges = _equal_text_links(nodes)
        if links is not None:
            edges = edges.unionByName(_links_between_ids(nodes, links))
        labels = partition_graph(
            nodes.select("node", "size"), edges, num_shards, passes, slack
        )
        slots = with_prefix_sum(labels.drop("size"), "slot", lit(1), "node", ["shard"])
        return nodes.join(slots, "node").select(
            "document", "size", "text_crc32", "shard", "slot"
        )

    return materialize_step(build_manifest, "manifest")


def write_shards(
    docs: DataFrame,
    manifest: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write ids and texts to a new Parquet table, partitioned by shard and sorted by slot."""
    temp_column = temp_column_name("text")
    key = document_key(id_column, text_column).alias("document")
    texts = docs.groupBy(key).agg(first(text_column).alias(temp_column))
    sharded_docs = skew_join(manifest, materialize(texts, "texts"), "document").select(
        col("document.id").alias(id_column),
        col(temp_column).alias(text_column),
        "shard",
        "slot",
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    passes: int = 10,
    slack: float = 0.01,
) -> DataFrame:
    """Assign a ``shard`` to each node, given links (``a``, ``b``).

    ``nodes`` must be materialized, with a unique ``node`` column and a ``size`` column.
    """
    symmetric_links = links.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    edges = materialize(symmetric_links.distinct(), "edges")
    linked = edges.select("node", lit(True).alias("linked")).distinct()
    nodes = materialize(
        skew_join(nodes, materialize(linked, "linked"), "node", "left"), "nodes"
    )
    total_size, mean_size = (
        value or 0 for value in nodes.agg(F.sum("size"), avg("size")).first()
    )

    labels = _fill(nodes.where("linked"), [0] * num_shards)
    loads = _shard_sizes(labels, num_shards)
    capacity = max(total_size, sum(loads) * (1 + slack)) / num_shards
    for _ in range(passes):
        moves = _apply_move_quotas(
            _propose_moves(edges, labels), edges, [capacity - load for load in loads]
        )
        if moves.isEmpty():
            break
        labels_with_moves = skew_join(
            labels, moves.select("node", "target"), "node", "left"
        )
        shard = coalesce("target", "shard").alias("shard")
        labels = materialize(labels_with_moves.select("node", "size", shard), "labels")
        loads = _shard_sizes(labels, num_shards)

    # Assign small documents last to correct the imbalance left by the large ones.
    unlinked = nodes.where(col("linked").isNull())
    is_large = col("size") > mean_size
    labels = labels.unionByName(_fill(unlinked.where(is_large), loads))
    return labels.unionByName(
        _fill(unlinked.where(~is_large), _shard_sizes(labels, num_shards))
    )


def _equal_text_links(nodes: DataFrame) -> DataFrame:
    """Link each group of identical texts as a star, so the edge count is linear, not quadratic."""
    groups = nodes.groupBy("content").agg(
        F.min("node").alias("b"), count("*").alias("copies")
    )
    hubs = materialize(groups.where("copies > 1").drop("copies"), "hubs")
    return skew_join(nodes, hubs, "content").select(col("node").alias("a"), "b")


def _links_between_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    first_nodes = nodes.groupBy(col("document.id").alias("id")).agg(
        F.min("node").alias("node")
    )
    id_to_node = materialize(first_nodes, "named")
    links = links.select(links[0].alias("from_id"), links[1].alias("to_id"))
    links = skew_join(links, id_to_node.toDF("from_id", "a"), "from_id")
    return skew_join(links, id_to_node.toDF("to_id", "b"), "to_id").select("a", "b")


def _shard_sizes(labels: DataFrame, num_shards: int) -> list[int]:
    sizes = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(num_shards)]


def _fill(nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Assign nodes by water-filling, raising the least-loaded shards to a common target load."""
    added_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (added_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    bounds = list(
        accumulate((max(target_load - load, 0.0) for load in loads[:-1]), initial=0.0)
    )
    midpoint = col("before") + col("size") / 2
    shard = F.size(F.filter(lit(bounds), lambda bound: bound <= midpoint)) - 1
    with_offsets = with_prefix_sum(nodes, "before", col("size"), "node")
    return materialize(
        with_offsets.select("node", "size", shard.alias("shard")), "labels"
    )


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return nodes that have ``gain`` more neighbours in a ``target`` shard than in their own."""
    neighbour_shards = labels.select(
        col("node").alias("other"), col("shard").alias("target")
    )
    neighbour_counts = (
        skew_join(edges, neighbour_shards, "other").groupBy("node", "target").count()
    )
    local_count = F.max(when(col("target") == col("shard"), col("count")).otherwise(0))
    best_moves = (
        skew_join(neighbour_counts, labels, "node")
        .groupBy("node", "size", "shard")
        .agg(
            max_by("target", struct("count", F.hash("node", "target"))).alias("target"),
            (F.max("count") - local_count).alias("gain"),
        )
    )
    return materialize(best_moves.where("gain > 0"), "wishes")


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a move if a higher-priority neighbour leaves its target shard or enters its source.

    This stops two neighbours from swapping shards indefinitely, so every pass reduces the edge cut.
    """
    priority = struct("gain", bitwise_not("node").alias("seniority"))
    neighbour_moves = moves.select(
        col("node").alias("other"),
        col("shard").alias("leaves"),
        col("target").alias("enters"),
        priority.alias("priority"),
    )
    max_priorities = (
        skew_join(edges, neighbour_moves, "other")
        .groupBy("node", "leaves", "enters")
        .agg(F.max("priority").alias("priority"))
    )
    conflicts = skew_join(max_priorities, moves, "node").where(
        "leaves = target OR enters = shard"
    )
    return moves.join(
        conflicts.where(col("priority") > priority).select("node"), "node", "anti"
    )


def _apply_move_quotas(
    moves: DataFrame, edges: DataFrame, free_capacity: list[float]
) -> DataFrame:
    """Return the moves that fit their shard pair's quota, prioritizing higher gains."""
    if moves.isEmpty():
        return moves
    pair_keys = ["shard", "target"]
    moves = materialize(_drop_conflicting_moves(moves, edges), "wishes")
    demands = moves.groupBy(pair_keys).agg(
        F.sum("size").alias("size"), F.sum("gain").alias("gain")
    )
    demands = demands.collect()
    quotas = _compute_move_quotas(demands, free_capacity)
    if all(quotas[demand.shard][demand.target] >= demand.size for demand in demands):
        return moves
    ranked_moves = with_prefix_sum(
        moves, "ahead", col("size"), "node", pair_keys, tier=-floor(log2("gain"))
    )
    quota = from_json(lit(str(quotas)), "array<array<double>>")[col("shard")][
        col("target")
    ]
    return materialize(ranked_moves.where(col("ahead") + col("size") <= quota), "moves")


def _compute_move_quotas(
    demands: list[Row], free_capacity: list[float]
) -> list[list[float]]:
    """Compute each shard pair's byte quota from the reverse flow plus the target's free capacity.

    An overloaded shard has negative free capacity, so it receives fewer bytes than it sends.
    """
    requested_bytes = {(demand.shard, demand.target): demand.size for demand in demands}
    quotas, free_capacity = [[0.0] * len(free_capacity) for _ in free_capacity], list(
        free_capacity
    )
    for shard, target, size, _ in sorted(
        demands, key=lambda row: (-row.gain / row.size, row)
    ):
        swap_bytes = min(size, requested_bytes.get((target, shard), 0))
        extra_bytes = max(min(size - swap_bytes, free_capacity[target]), -swap_bytes)
        free_capacity[target] -= extra_bytes
        quotas[shard][target] = swap_bytes + extra_bytes
    return quotas
