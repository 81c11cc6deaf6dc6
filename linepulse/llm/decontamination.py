"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
)

from linepulse.llm.frames import (
    prefiltered_left_join,
    document_key,
    skew_join,
    temp_column_name,
)
from linepulse.llm.positional_index import (
    build_index,
    find_phrases,
    indexed_documents,
    extract_terms,
)
from linepulse.storage import materialize, materialize_step

WINDOW_WORDS = 10


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_term: bool = True,
) -> DataFrame:
    """Build a temporary index of ``docs`` and return its ``search_index`` report."""

    def build_report() -> DataFrame:
        index = materialize(build_index(docs, id_column, text_column, by_term), "index")
        return search_index(index, benchmark, window)

    return materialize_step(build_report, "contamination")


def search_index(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report each indexed document's overlap with a benchmark (``item_id``, ``text``).

    Each n-gram of ``window`` words in an item is run as a phrase query against the stored index;
    a shorter item is a single phrase. Returns the ``document`` key, ``n_words``, the matched word
    ``spans`` (zero-based ``start``, ``stop``), their total word count ``n_hit``, and the sorted
    ``item_ids``.

    Null or empty texts never match. Duplicate documents each get a row, and duplicate items count
    once. Items with a null id still match but are omitted from ``item_ids``. An empty benchmark
    yields no matches, and an empty index yields no rows. Extra columns are ignored.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    ngrams = materialize(_benchmark_ngrams(benchmark, window), "windows")
    phrases = ngrams.select("terms").distinct()
    queries = materialize(phrases, "phrases").withColumn(
        "query", monotonically_increasing_id()
    )
    queries = materialize(queries, "queries")
    matches = materialize(find_phrases(index, queries), "matches")

    query_items = materialize(
        skew_join(ngrams, queries, "terms").drop("terms").distinct(), "sources"
    )
    doc_items = skew_join(matches, query_items, "query").groupBy("doc")
    doc_items = doc_items.agg(array_sort(collect_set("item_id")).alias("item_ids"))
    hits = materialize(_merge_match_spans(matches).join(doc_items, "doc"), "hits")
    return skew_join(indexed_documents(index), hits, "doc", "left").select(
        "document",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_term: bool = True,
) -> DataFrame:
    """Drop documents in which ``measure_contamination`` finds a match, preserving all columns."""
    key = temp_column_name("key")
    hit_count = temp_column_name("hit")
    report = measure_contamination(
        docs, benchmark, window, id_column, text_column, by_term
    )
    hits = (
        report.where("n_hit > 0")
        .select("document", "n_hit")
        .distinct()
        .toDF(key, hit_count)
    )
    keyed = docs.withColumn(key, document_key(id_column, text_column))
    return (
        prefiltered_left_join(keyed, materialize(hits, "hits"), key)
        .where(col(hit_count).isNull())
        .drop(key, hit_count)
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", extract_terms(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - (window - 1), lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    return items.select("item_id", explode(ngrams).alias("terms")).where(
        size("terms") > 0
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` per document and count their words."""
    doc_window = Window.partitionBy("doc").orderBy("start", "query")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn("stop", col("start") + col("length"))
        .withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return spans.groupBy("doc").agg(
        array_sort(collect_list(struct("start", "stop"))).alias("spans"),
        F.sum(col("stop") - col("start")).alias("n_hit"),
    )
