"""Tests for the SparkSession used by streaming services."""

from pyspark.sql import SparkSession

from linepulse.session import STREAMING_SETTINGS, create_streaming_session


def test_streaming_session_inherits_parent_config_without_modifying_it(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 5000)
    configure("spark.sql.maxConcurrentOutputFileWriters", 2)
    parent_session = SparkSession.builder.config(
        "spark.task.maxFailures", 9
    ).getOrCreate()
    original_settings = parent_session.conf.getAll

    settings = create_streaming_session(parent_session).conf.getAll
    assert settings.keys() >= STREAMING_SETTINGS.keys()
    assert settings["spark.sql.maxConcurrentOutputFileWriters"] == "2"
    assert settings["spark.sql.shuffle.partitions"] == "5000"
    assert parent_session.conf.getAll == original_settings
