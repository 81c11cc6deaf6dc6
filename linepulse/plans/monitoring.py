"""Queries that replay the event archive through the streaming monitors, with restarts."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.plans.trial import RunContext
from linepulse.schemas import LINE_KEY, TIME_ORDER
from linepulse.storage import Folder
from linepulse.streaming import alerts, live_tables, production

_ARRIVAL_ORDER = ("arrival_seq",)


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final production and yield per line for each closed daily window."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(
        production.all_weighings, TIME_ORDER, production.start_daily_close
    )
    return Folder(spark, ctx.output).read(production.CLOSED_WINDOW)


def stream_sliding_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield per line in one-hour windows sliding every 15 minutes, flagging low yield."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(
        production.weighed_units, _ARRIVAL_ORDER, production.start_sliding_yield
    )
    return production.read_sliding_yield(spark, ctx.output)


def stream_production_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each line's pack weighings into production runs split by inactivity gaps."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(
        production.pack_weighings, TIME_ORDER, production.start_production_runs
    )
    return production.read_production_runs(spark, ctx.output, ctx.progress)


def stream_rejects_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rejected unit to its line's oil temperatures from the preceding 30 minutes."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(
        production.rejects_and_oil, TIME_ORDER, production.start_rejects_with_oil
    )
    return production.read_rejects_with_oil(spark, ctx.output, ctx.progress)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current state: last-seen time, line assignment and battery."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(
        live_tables.device_reports, _ARRIVAL_ORDER, live_tables.start_device_state
    )
    state_cols = (
        "first_seen",
        "last_seen",
        "events",
        *LINE_KEY,
        "device_name",
        "f_cnt",
    )
    devices_df = live_tables.device_table(spark, ctx.output).read()
    return devices_df.select(
        "dev_eui", *state_cols, "battery_mv", "battery_status", "battery_at"
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for devices inactive for over two hours, with the time reporting resumed."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(alerts.regular_reports, TIME_ORDER, alerts.start_silence_alerts)
    return alerts.read_silence_alerts(spark, ctx.output)


def stream_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-battery alerts, throttled to one per device and status every 24 hours."""
    ctx = RunContext(spark, data_dir)
    ctx.replay_archive(
        alerts.low_batteries, _ARRIVAL_ORDER, alerts.start_battery_alerts
    )
    return Folder(spark, ctx.output).read(alerts.BATTERY_ALERT)
