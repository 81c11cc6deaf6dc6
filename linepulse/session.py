"""Spark session factories and tuning defaults. These settings do not affect job results."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Services rerun the same plans in every micro-batch, and they exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per column slows down building the wide parser plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
STREAMING_SETTINGS = {
    # Windows may stay open indefinitely, so keep state on disk with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows within each partition to reduce the shuffle for high-volume lines.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A micro-batch touches few output partitions, so concurrent writers can avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def get_session(
    app_name: str = "linepulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Master and sizing come from ``spark-submit`` or ``settings``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, using ``STREAMING_SETTINGS`` as defaults.

    Spark fixes the number of state partitions at a service's first batch, so size
    ``spark.sql.shuffle.partitions`` for future cluster growth. If it is unset, only local sessions,
    which cannot scale out, default to one partition per core.
    """
    session = spark.newSession()
    sc = spark.sparkContext
    conf = STREAMING_SETTINGS | spark.conf.getAll
    if sc.master.partition("[")[0] == "local":
        conf.setdefault("spark.sql.shuffle.partitions", str(sc.defaultParallelism))
    for key, value in conf.items() - session.conf.getAll.items():
        # A reused session may list application-wide settings, which cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
