"""Schemas and reader for the tables in a corpus folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.sources.datasets import dataset_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` from a corpus folder."""
    return spark.read.schema(TABLES[name]).parquet(dataset_path(data_dir, name))
