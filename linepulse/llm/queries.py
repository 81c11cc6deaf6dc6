"""Queries that run each operator with production settings on a corpus directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from linepulse.llm import (
    decontamination,
    html_extraction,
    packing,
    pseudonyms,
    quality,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from linepulse.llm.corpus import read_corpus
from linepulse.llm.tokenization import tokenizer_file

SHARDS = 8
CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"

# Spark redacts settings whose names contain "secret" from its logs.
PSEUDONYM_KEY_SETTING = "spark.linepulse.llm.pseudonymSecret"
# This key is public and provides no security. It only makes demo runs reproducible.
_DEMO_KEY = "linepulse trial key"


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. Set ``PSEUDONYM_KEY_SETTING`` for real data."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY).encode()


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set for toxicity evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``docs`` labelled in ``data_dir``, excluding the holdout."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.where(~is_held_out()))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` to a sequence, replacing its token ids with a checksum."""
    chunks = packing.tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), CONTEXT_TOKENS
    )
    checksums = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(checksums, packing.PackingRules(tokens=CONTEXT_TOKENS))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of PII values replaced."""
    docs = pseudonyms.pseudonymize(
        read_corpus(spark, data_dir, "documents"), pseudonym_key(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("pseudonyms.kind")), ",").alias("kinds"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts."""
    return sharding.shard_documents(
        read_corpus(spark, data_dir, "documents"), SHARDS
    ).select(
        col("document.id").alias("doc_id"),
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its training sequence and its position in that sequence."""
    return packing_plan(read_corpus(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a summary of the matching items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark).select(
        col("document.id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.assess_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir, "documents")
    return toxicity.with_toxicity_scores(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of duplicate words removed and a hash of the remaining text."""
    docs = repeated_passages.remove_repeated_passages(
        read_corpus(spark, data_dir, "documents")
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", digest)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = read_corpus(spark, data_dir, "documents")
    return token_counts.with_token_counts(
        docs, tokenizer_file(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    ).select(
        col("document.id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )
