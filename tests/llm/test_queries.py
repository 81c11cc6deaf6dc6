"""Tests for the corpus queries that have SQL equivalents, and for the CLI."""

import duckdb
import pytest

from linepulse.llm import queries, queries_sql
from linepulse.llm.__main__ import main
from linepulse.llm.corpus import TABLES
from linepulse.sources.datasets import dataset_path
from tests.comparison import assert_same_table

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.deduplicated_passages: queries_sql.DEDUPLICATED_PASSAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["document_token_counts", data_dir, str(tmp_path / "counts")])
    counts = spark.read.parquet(str(tmp_path / "counts"))
    assert (
        counts.count()
        == spark.read.parquet(dataset_path(data_dir, "documents")).count()
    )
