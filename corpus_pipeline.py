"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the labels and the benchmark. All stages except the last preserve the input columns, so extra
columns pass through unchanged. Every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from linepulse.llm import decontamination, pseudonyms, queries, simhash, toxicity
from linepulse.llm.corpus import read_corpus
from linepulse.llm.frames import temp_column_name
from linepulse.storage import materialize_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.5 or higher.

    Null and empty texts are kept. Nothing is dropped if the labels lack toxic or clean examples.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash group.

    Exact duplicate rows form one group, as do all null and empty texts.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null texts are kept."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    # Sorting postings would fill the heap while the other stages' Python workers still hold memory.
    return decontamination.drop_contaminated(docs, benchmark, by_term=False)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for the affected rows.

    No rows are dropped, and null texts remain null.
    """
    spans_col = temp_column_name("spans")
    rewritten = pseudonyms.pseudonymize(
        docs, queries.pseudonym_key(spark), spans_column=spans_col
    )
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return rewritten.withColumn("n_chars", n_chars).drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences; null or empty text yields only the EOS id."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the documents in ``sf_dir``, materializing each stage's output.

    Each intermediate Parquet table is deleted as soon as the next stage completes.
    """

    def run_stage(stage_no: int) -> DataFrame:
        if stage_no == 1:
            docs = read_corpus(spark, sf_dir, "documents")
        else:
            docs = materialize_step(
                partial(run_stage, stage_no - 1), STAGES[stage_no - 2][0]
            )
        _, stage = STAGES[stage_no - 1]
        return stage(spark, docs, sf_dir)

    return materialize_step(partial(run_stage, len(STAGES)), STAGES[-1][0])
