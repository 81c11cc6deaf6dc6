"""Command-line interface: one subcommand per job or service, plus ``query`` for named queries.

Each command's options are generated from its function's signature, so the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from linepulse.functions.instants import require_instant
from linepulse.jobs import archive, kpi, learning, normalize, retention
from linepulse.jobs.catch_up import catch_up
from linepulse.jobs.edge import backfill_edge_logs
from linepulse.jobs.end_to_end import backfill_everything
from linepulse.jobs.repair import repair_warehouse
from linepulse.jobs.shifts import report_shifts
from linepulse.operators.kpi import DEFAULT_RULES, KpiRules
from linepulse.operators.parsing import PayloadValuePaths
from linepulse.plans.catalog import named_queries
from linepulse.schemas import ARCHIVED_EVENT
from linepulse.session import get_session, create_streaming_session
from linepulse.sources.datasets import stream_table
from linepulse.storage import temporary_tables
from linepulse.streaming import alerts, live_tables, production
from linepulse.streaming.edge import start_edge_sender, start_log_collector
from linepulse.streaming.end_to_end import start_all_stages
from linepulse.streaming.kpi_service import start_kpi_service
from linepulse.streaming.loader import start_loader
from linepulse.streaming.parser import start_bounded_dedup, start_parser
from linepulse.streaming.runtime import StreamConfig, running

STEP_ROWS = 5_000_000

# Maps each command and mode to its entry point. The first mode is the default.
COMMANDS: dict[str, dict[str, Callable]] = {
    "edge": {"realtime": start_edge_sender, "backfill": backfill_edge_logs},
    "parse": {"realtime": start_parser, "backfill": normalize.backfill_events},
    "kpi": {"realtime": start_kpi_service, "backfill": kpi.backfill_kpis},
    "load": {"realtime": start_loader, "backfill": archive.rebuild_tables},
    "all": {"realtime": start_all_stages, "backfill": backfill_everything},
    "collect-logs": {"realtime": start_log_collector},
    "bounded-dedup": {"realtime": start_bounded_dedup},
    "current-kpis": {"realtime": live_tables.start_current_kpis},
    "device-state": {"realtime": live_tables.start_device_state},
    "daily-close": {"realtime": production.start_daily_close},
    "sliding-yield": {"realtime": production.start_sliding_yield},
    "production-runs": {"realtime": production.start_production_runs},
    "rejects-with-oil": {"realtime": production.start_rejects_with_oil},
    "silence-alerts": {"realtime": alerts.start_silence_alerts},
    "battery-alerts": {"realtime": alerts.start_battery_alerts},
    "catch-up": {"backfill": catch_up},
    "dead-letters": {"backfill": normalize.backfill_dead_letters},
    "redrive": {"backfill": normalize.redrive_dead_letters},
    "quarantine": {"backfill": archive.quarantine_undecodable},
    "republish": {"backfill": archive.republish_archive},
    "merge-archive": {"backfill": archive.merge_into_archive},
    "append-archive": {"backfill": retention.append_to_archive},
    "retire-events": {"backfill": retention.retire_events},
    "repair-warehouse": {"backfill": repair_warehouse},
    "shift-report": {"backfill": report_shifts},
    "device-history": {"backfill": archive.store_assignment_history},
    "refresh-kpis": {"backfill": kpi.refresh_daily_kpis},
    "compact-kpis": {"backfill": kpi.compact_kpi_history},
    "restate-kpis": {"backfill": kpi.restate_kpis},
    "summarize-uplinks": {"backfill": learning.summarize_uplinks},
    "learn-reject-risk": {"backfill": learning.learn_reject_risk},
    "learn-stop-warning": {"backfill": learning.learn_stop_warning},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, rejecting invalid or missing settings before Spark starts.

    Any temporary tables the command creates are removed when it exits.
    """
    with temporary_tables():
        _run(build_parser(), argv)


def _run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    args = parser.parse_args(argv)
    if args.command == "query":
        _write_or_show(
            named_queries()[args.name](get_session(), args.data_dir), args.output
        )
        return

    function = COMMANDS[args.command][args.mode]
    try:
        settings = _resolve_settings(function, args)
    except ValueError as error:
        parser.error(f"{args.command} in {args.mode} mode: {error}")
    spark = get_session(f"linepulse {args.command}")
    if args.mode == "realtime":
        _run_service(function, create_streaming_session(spark), settings)
    elif (result := function(spark, **settings)) is not None:
        _write_or_show(result, args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command function's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="linepulse", description="Factory telemetry on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, modes in COMMANDS.items():
        help_texts = {
            mode: inspect.getdoc(function) for mode, function in modes.items()
        }
        subparser = subparsers.add_parser(
            name,
            help=next(iter(help_texts.values())).splitlines()[0],
            description="\n\n".join(
                f"[{mode}] {text}" for mode, text in help_texts.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--mode", choices=list(modes), default=next(iter(modes)))
        _add_options(subparser, modes.values())

    queries = named_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query over a data folder.",
        description="\n".join(
            f"{name:28}{inspect.getdoc(fn)}" for name, fn in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=list(queries), metavar="name")
    query_parser.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    for name, subparser in subparsers.choices.items():
        if name == "query" or "backfill" in COMMANDS[name]:
            subparser.add_argument(
                "--output", help="a new Parquet folder for the result; else it is shown"
            )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, functions: Iterable[Callable]
) -> None:
    parameters = {
        name: p for function in functions for name, p in _parameters(function).items()
    }
    for name, parameter in parameters.items():
        if parameter.annotation in (str, str | None, DataFrame):
            parser.add_argument(
                _flag(name), metavar="NAME" if name == "label" else "LOCATION"
            )
        elif parameter.annotation in (datetime | str, datetime | str | None):
            parser.add_argument(_flag(name), type=instant, metavar="INSTANT")
        elif parameter.annotation in (timedelta, timedelta | None):
            parser.add_argument(_flag(name), type=seconds, metavar="SECONDS")
        elif parameter.annotation in (int, int | None):
            parser.add_argument(_flag(name), type=int)
        elif parameter.annotation is bool:
            parser.add_argument(_flag(name), action="store_true")
    if "progress" in parameters:
        parser.add_argument(
            "--checkpoint", metavar="LOCATION", help="where progress is saved"
        )
        parser.add_argument(
            "--every", type=seconds, default="5", metavar="SECONDS", help="the pace"
        )
        parser.add_argument("--once", action="store_true", help="stop when caught up")
        parser.add_argument(
            "--step-rows",
            type=int,
            default=STEP_ROWS,
            help="the size of a backlog's steps",
        )
    if "rules" in parameters:
        parser.add_argument(
            "--window", type=seconds, default=DEFAULT_RULES.window, metavar="SECONDS"
        )
        parser.add_argument(
            "--grace", type=seconds, default=DEFAULT_RULES.grace, metavar="SECONDS"
        )
        parser.add_argument(
            "--low", type=float, default=DEFAULT_RULES.low, metavar="GRAMS"
        )
        parser.add_argument(
            "--high", type=float, default=DEFAULT_RULES.high, metavar="GRAMS"
        )
    if "values" in parameters:
        for flag in ("--number", "--boolean"):
            parser.add_argument(
                flag,
                nargs=2,
                action="append",
                default=[],
                metavar=("METRIC", "JSON_PATH"),
            )


def instant(text: str) -> datetime:
    """Parse an option value as a timezone-aware datetime."""
    return require_instant(text, "the value")


def seconds(text: str) -> timedelta:
    """Parse an option value as a duration in seconds."""
    return timedelta(seconds=float(text))


def _resolve_settings(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    """Build the function's keyword arguments from the parsed options.

    Raises ValueError if an option is missing, out of range or belongs to another mode.
    """
    parameters, provided = _parameters(function), dict(vars(args))
    if provided.get("checkpoint"):
        trigger_interval = None if args.once else args.every
        provided["progress"] = StreamConfig(
            args.checkpoint, trigger_interval, args.step_rows
        )
    if "late_to" in parameters and args.destination and not args.late_to:
        provided["late_to"] = f"{args.destination.rstrip('/')}-late"
    if "rules" in parameters:
        provided["rules"] = KpiRules(args.window, args.grace, args.low, args.high)
    if "values" in parameters and (args.number or args.boolean):
        provided["values"] = PayloadValuePaths(dict(args.number), dict(args.boolean))

    settings = {
        name: provided[name]
        for name in parameters
        if provided.get(name) not in (None, "")
    }
    required = [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
    if missing := [_flag(name) for name in required if name not in settings]:
        raise ValueError(f"{', '.join(missing)} must be given")
    all_names = {
        name for fn in COMMANDS[args.command].values() for name in _parameters(fn)
    }
    if unsupported := [
        _flag(name)
        for name in sorted(all_names - parameters.keys())
        if provided.get(name)
    ]:
        raise ValueError(f"{', '.join(unsupported)} belongs to another mode")
    return settings


def _parameters(function: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(function).parameters.items()
        if name != "spark"
    }


def _flag(parameter: str) -> str:
    return (
        "--checkpoint"
        if parameter == "progress"
        else f"--{parameter.replace('_', '-')}"
    )


def _run_service(
    start: Callable, spark: SparkSession, settings: dict[str, object]
) -> None:
    """Run a streaming service until it terminates. If one query fails, stop the others."""
    if "events" in settings:
        queries = start(
            stream_table(spark, settings.pop("events"), ARCHIVED_EVENT), **settings
        )
    else:
        queries = start(spark, **settings)
    with running(queries):
        spark.streams.awaitAnyTermination()


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
