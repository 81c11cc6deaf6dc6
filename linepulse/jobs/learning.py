"""Batch jobs that build, persist and apply models and sketches from the event archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linepulse.analytics.devices import estimate_distinct, uplink_sketches
from linepulse.functions.instants import require_instant
from linepulse.models.reject_risk import RejectRiskModel, build_unit_examples
from linepulse.models.stop_warning import StopWarningModel, build_stop_examples
from linepulse.schemas import ARCHIVED_EVENT
from linepulse.sinks.files import overwrite_partitions
from linepulse.sources.datasets import read_table
from linepulse.storage import Folder, materialize


def learn_reject_risk(
    spark: SparkSession, source: str, destination: str, until: datetime | str
) -> DataFrame:
    """Train the reject model on events before ``until``, save it, and score later units."""
    until = require_instant(until, "the end of the training period")
    examples = materialize(
        build_unit_examples(read_table(spark, source, ARCHIVED_EVENT)), "examples"
    )
    model = RejectRiskModel.train(examples, until)
    model.save(destination)
    holdout = examples.where(col("edge_ingest_time") >= until)
    return model.score(holdout).select("arrival_seq", "rejected", "risk")


def learn_stop_warning(
    spark: SparkSession, source: str, destination: str, until: datetime | str
) -> DataFrame:
    """Train the stop model on events before ``until``, save it, and score later reports."""
    until = require_instant(until, "the end of the training period")
    examples = materialize(
        build_stop_examples(read_table(spark, source, ARCHIVED_EVENT)), "examples"
    )
    model = StopWarningModel.train(examples, until)
    model.save(destination)
    holdout = examples.where(col("edge_ingest_time") >= until)
    return model.score(holdout).select("arrival_seq", "dev_eui", "stops", "risk")


def summarize_uplinks(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Store the archive's daily sketches, and estimate distinct counts from all stored days."""
    sketches = uplink_sketches(read_table(spark, source, ARCHIVED_EVENT))
    table = Folder(spark, destination)
    overwrite_partitions(sketches.hint("rebalance", "event_date"), table, "event_date")
    return estimate_distinct(table.read(sketches.schema))
