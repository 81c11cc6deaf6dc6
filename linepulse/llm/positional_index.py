"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a Parquet table with one posting (``term``, ``doc``, ``position``) per word. Each file
is the segment for one input split, with postings clustered by term, so indexing needs no shuffle
and frequent terms are distributed across all segments. A search starts from the postings of each
query's rarest term and intersects them with those of the other terms, shifted by their offsets.

Implemented with the DataFrame API only.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from linepulse.llm.frames import document_key, skew_join, split_by_key_bitmap
from linepulse.storage import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are enumerated
# because Java's regex engine uses a lookup table for single characters but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII only. Null yields an empty array."""
    return transform(_words(text), _normalize_term)


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_term: bool = True,
) -> DataFrame:
    """Build a posting for every word in every row. Materialize the result before searching it.

    ``doc`` is a generated row id, so duplicates and rows with null ids are indexed normally. Each
    row's first posting also holds its ``header``; a row with no words gets a header-only posting.

    If ``by_term`` is false, postings stay in document order. Search results are the same, and no
    task has to hold a segment's postings in memory to sort them.
    """
    tokenized_df = docs.select(
        monotonically_increasing_id().alias("doc"),
        document_key(id_column, text_column).alias("document"),
        _words(col(text_column)).alias("words"),
    )
    header = struct("document", size("words").cast("long").alias("n_words"))
    words = tokenized_df.select("doc", header.alias("header"), "words").select(
        "doc", "header", posexplode_outer("words").alias("position", "word")
    )
    is_first = coalesce("position", lit(0)) == 0
    postings = words.select(
        _normalize_term(col("word")).alias("term"),
        "doc",
        "position",
        when(is_first, col("header")).alias("header"),
    )
    return postings.sortWithinPartitions(F.hash("term")) if by_term else postings


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc``, the ``document`` key and ``n_words`` for every indexed row."""
    return index.where(col("header.n_words").isNotNull()).select("doc", "header.*")


def find_phrases(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return every exact phrase match as (``query``, ``doc``, ``start``, ``length``).

    ``queries`` has a unique ``query`` and an array of ``terms``. A query with no terms has no
    matches. Overlapping matches are all returned.
    """
    probes = _rank_terms_by_rarity(index, queries)
    candidates = skew_join(_postings(index), probes.where("rank = 1"), "term").select(
        "query", "doc", (col("position") - col("offset")).alias("start"), "length"
    )
    candidates = materialize(candidates.where("start >= 0"), "candidates")
    # The two rarest terms prune nearly all false positives before long posting lists are joined.
    candidates = materialize(
        _intersect(candidates, index, probes.where("rank = 2")), "candidates"
    )
    return _intersect(candidates, index, probes.where("rank > 2"))


def find_nearby(index: DataFrame, queries: DataFrame, width: int) -> DataFrame:
    """Return each ``width``-word window (``query``, ``doc``, ``start``) with all a query's terms.

    Terms may appear in any order, and duplicate terms only need to match once. Each window starts
    at a query term. ``queries`` has the same schema as in ``find_phrases``.
    """
    if width < 1:
        raise ValueError("the width must be at least one word")
    probes = _rank_terms_by_rarity(
        index, queries.withColumn("terms", array_distinct("terms"))
    )
    anchors = skew_join(_postings(index), probes.where("rank = 1"), "term")
    anchors = materialize(
        anchors.select("query", "doc", col("position").alias("anchor")), "anchors"
    )

    anchor_block = floor(col("anchor") / width)
    block_probes = skew_join(anchors, probes, "query").withColumn(
        "block", explode(sequence(anchor_block - 1, anchor_block + 1))
    )
    postings = _postings_for(index, probes, anchors)
    nearby_hits = block_probes.join(
        postings.withColumn("block", floor(col("position") / width)),
        ["doc", "block", "term"],
    )
    hits_by_anchor = nearby_hits.groupBy("query", "doc", "anchor", "length").agg(
        collect_list(struct("position", "rank")).alias("seen")
    )

    def is_in_window(position: Column) -> Column:
        return position.between(col("start"), col("start") + (width - 1))

    ranks_in_window = F.filter("seen", lambda hit: is_in_window(hit["position"]))[
        "rank"
    ]
    has_all_terms = size(array_distinct(ranks_in_window)) == col("length")
    windows = hits_by_anchor.withColumn("start", explode("seen.position"))
    windows = windows.where(is_in_window(col("anchor")) & has_all_terms)
    return windows.select("query", "doc", "start").distinct()


def _words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase ASCII only. ``lower`` is much faster, but would also change non-ASCII letters."""
    return when(octet_length(word) == length(word), lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _postings(index: DataFrame) -> DataFrame:
    return index.select("term", "doc", "position")


def _postings_for(
    index: DataFrame, probes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return postings for the probe terms, filtering out most non-candidate documents."""
    postings = skew_join(
        _postings(index), probes.select("term").distinct(), "term", "semi"
    )
    return split_by_key_bitmap(postings, candidates, "doc")[0]


def _rank_terms_by_rarity(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each query's terms with their ``offset`` and frequency ``rank``, rarest first."""
    terms = queries.select(
        "query",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    postings = skew_join(
        index.select("term"), terms.select("term").distinct(), "term", "semi"
    )
    frequencies = materialize(postings.groupBy("term").count(), "frequencies")
    rarest_first = Window.partitionBy("query").orderBy(
        asc_nulls_first("count"), "offset"
    )
    terms_with_counts = skew_join(terms, frequencies, "term", "left")
    ranked_terms = terms_with_counts.withColumn("rank", row_number().over(rarest_first))
    return materialize(ranked_terms.drop("count"), "probes")


def _intersect(candidates: DataFrame, index: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep candidates where each of the query's ``probes`` has a posting at the expected offset."""
    expected = skew_join(
        candidates, probes.select("query", "offset", "term"), "query", "left"
    )
    expected = expected.withColumn("position", col("start") + col("offset"))
    postings = _postings_for(index, probes, candidates).withColumn("posted", lit(True))
    is_missing = col("term").isNotNull() & col("posted").isNull()
    joined = expected.join(postings, ["doc", "position", "term"], "left")
    flagged = joined.groupBy(candidates.columns).agg(
        bool_or(is_missing).alias("refuted")
    )
    return flagged.where("NOT refuted").drop("refuted")
