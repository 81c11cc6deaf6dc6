"""Pack tokenized documents into training sequences using best-fit decreasing vector bin packing.

Each document piece consumes three resources of its sequence: tokens, one document slot, and an
attention cost equal to its squared length. Pieces are assigned longest first. Among the sequences
with enough capacity in all three, a piece goes to the one whose residual capacity scores lowest.
The two scores follow Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from linepulse.llm.batches import BatchFunction, unflatten_bytes, with_text_results
from linepulse.llm.token_ids import TOKEN_ID, TextEncoder, merges_by_rank
from linepulse.llm.tokenization import read_tokenizer
from linepulse.operators.groups import apply_per_group
from linepulse.schemas import LONG, build_schema, select_fields
from linepulse.storage import materialize


@dataclass(frozen=True)
class PackingRules:
    """Per-sequence capacity limits and the heuristic used to choose a sequence for a piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    """The maximum sum of squared piece lengths. Defaults to ``tokens`` squared."""
    score: Literal["dot", "norm"] = "dot"
    """The weighted dot product of piece demand and residual capacity, or the residual's norm."""
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    """Score weights for the normalized token, document and attention dimensions."""

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or self.score not in ("dot", "norm"):
            raise ValueError(
                "capacities must be positive, and the score 'dot' or 'norm'"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    piece_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``piece_tokens``.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32). The first piece holds the remainder, so all
    others are full. Null or empty text yields only ``end_id``. Rows are tokenized independently,
    including duplicates and rows with null ids. Extra columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, merges_by_rank(definition))
    )
    tokenized_df = with_text_results(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")),
        "text",
        lambda: _make_piece_splitter(
            TextEncoder(*broadcast.value), piece_tokens, end_id
        ),
        "pieces array<struct<piece int, start long, length long, token_ids binary>>",
    )
    return tokenized_df.select(col("id").alias(id_column), inline("pieces"))


def pack_pieces(
    pieces: DataFrame, rules: PackingRules = PackingRules(), pool_pieces: int = 8192
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packing contiguously from 0.

    Only ``length`` is read; other columns are preserved. Pieces are hash-partitioned into pools of
    about ``pool_pieces``, which are packed independently. Each pool follows the corpus's length
    distribution and adds at most one partially filled sequence.

    Every row is assigned, including duplicates. Ties go to the earlier row and the older sequence.
    A null length counts as 0, and a piece too long for any sequence raises ``ValueError``. Empty
    input returns no rows.
    """
    indexed_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        coalesce("length", lit(0)).alias("length"),
        monotonically_increasing_id().alias("serial"),
    )
    staged_df = materialize(indexed_df, "pieces")
    num_pieces, max_length = staged_df.agg(count("*"), F.max("length")).first()
    if (max_length or 0) > rules.longest_piece:
        raise ValueError(f"a piece of {max_length} tokens fits no sequence")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("serial", "ascending")])
        first_pieces, offsets = best_fit(pool["length"].to_pylist(), rules)
        return pa.table(
            [pool["row"], pool["serial"].take(first_pieces), offsets], schema.names
        )

    schema = build_schema(
        select_fields(staged_df.schema, "row"), sequence_id=LONG, offset=LONG
    )
    num_pools = max(math.ceil(num_pieces / pool_pieces), 1)
    pooled_df = staged_df.withColumn("pool", pmod(xxhash64("serial"), lit(num_pools)))
    packed_df = apply_per_group(pooled_df, ["pool"], pack_pool, schema)
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``token_ids`` and piece start ``offsets`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: list[int], rules: PackingRules) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to sequences, given their ``lengths`` in descending order.

    Returns, for each piece, the index of its sequence's first piece and its own token offset.
    """
    capacity = np.array(rules.capacities, float)
    scale = np.array(rules.weights) / capacity**2
    free = np.empty((3, len(lengths)))
    sequence_heads, first_pieces, offsets = np.empty((3, len(lengths)), np.int64)
    num_sequences = 0
    for piece, length in enumerate(lengths):
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(free[0, :num_sequences] >= length)
        feasible = candidates[
            (free[1, candidates] >= 1) & (free[2, candidates] >= demand[2])
        ]
        if len(feasible):
            residual = free[:, feasible] - demand[:, None]
            scores = (
                (scale * demand) @ residual
                if rules.score == "dot"
                else scale @ residual**2
            )
            target = feasible[scores.argmin()]
        else:
            target = num_sequences
            num_sequences = num_sequences + 1
            free[:, target], sequence_heads[target] = capacity, piece
        first_pieces[piece], offsets[piece] = (
            sequence_heads[target],
            rules.tokens - free[0, target],
        )
        free[:, target] -= demand
    return first_pieces, offsets


def _make_piece_splitter(
    encoder: TextEncoder, piece_tokens: int, end_id: int
) -> BatchFunction:
    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids, text_bounds = encoder.encode(texts)
        ids = np.insert(ids, text_bounds[1:], end_id)
        return [_split_into_pieces(ids, np.diff(text_bounds) + 1, piece_tokens)]

    return tokenize_batch


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, piece_tokens: int
) -> pa.Array:
    """Split flattened token ids into a list of pieces per document, using ``doc_lengths``."""
    counts = -(-doc_lengths // piece_tokens)
    list_offsets = np.concatenate([[0], np.cumsum(counts)])
    piece_index = np.arange(list_offsets[-1]) - np.repeat(list_offsets[:-1], counts)
    stop = (
        np.repeat(doc_lengths - (counts - 1) * piece_tokens, counts)
        + piece_index * piece_tokens
    )
    length = np.minimum(stop, piece_tokens)
    token_ids = unflatten_bytes(
        ids.view(np.uint8), np.cumsum([0, *length]) * TOKEN_ID.itemsize
    )
    pieces = pa.StructArray.from_arrays(
        [
            piece_index.astype(np.int32),
            stop - length,
            length,
            token_ids.cast(pa.binary()),
        ],
        ["piece", "start", "length", "token_ids"],
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), pieces)
