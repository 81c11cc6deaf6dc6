"""Tests for the command-line interface."""

import json

import pytest

from linepulse import schemas
from linepulse.cli import COMMANDS, build_parser, main
from linepulse.sources.bus import FolderBus
from linepulse.streaming.live_tables import device_table
from tests.builders import (
    make_archive_df,
    at,
    make_envelope,
    make_event,
    make_messages_df,
    append_to_bus,
    collect_sorted,
    append_to_table,
    unit,
    make_uplink,
)

EDGE_ARGS = ["edge", "--source", "logs", "--destination", "bus", "--audit", "audit"]


@pytest.mark.parametrize("command", [*COMMANDS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_stages_default_to_realtime():
    assert build_parser().parse_args(EDGE_ARGS).mode == "realtime"


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (EDGE_ARGS, "--checkpoint must be given"),
        (
            [*EDGE_ARGS, "--checkpoint", "c", "--cutoff", "2024-01-01T00:00:00Z"],
            "another mode",
        ),
        ([*EDGE_ARGS, "--mode", "sometimes"], "invalid choice"),
        ([*EDGE_ARGS, "--mode", "backfill"], "--cutoff must be given"),
        (
            [*EDGE_ARGS, "--mode", "backfill", "--cutoff", "2024-01-01"],
            "invalid instant",
        ),
        (
            [
                "kpi",
                "--mode",
                "backfill",
                "--source",
                "a",
                "--destination",
                "b",
                "--low",
                "20",
            ],
            "band",
        ),
        (["query", "no_such_query", "data"], "invalid choice"),
    ],
)
def test_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err


def test_kpi_backfill_uses_rules_from_cli_options(spark, folder):
    source = append_to_table(
        make_archive_df(spark, [unit(at(90), 20.0)]), folder / "archive"
    )
    output = (folder / "out").path
    path_args = [
        "--source",
        source,
        "--destination",
        (folder / "bus").path,
        "--output",
        output,
    ]
    main(
        [
            "kpi",
            "--mode",
            "backfill",
            *path_args,
            "--window",
            "3600",
            "--low",
            "19",
            "--high",
            "21",
        ]
    )
    assert collect_sorted(spark.read.parquet(output), "window_start", "value_num") == [
        (at(60), 1.0)
    ]


def test_parser_uses_payload_mapping_from_cli_options(spark, folder):
    bus_path = append_to_bus(
        make_messages_df(
            spark, [make_envelope(body=make_uplink(grams=13.5), metric="WEIGHT")]
        ),
        folder / "bus",
    )
    path_args = [
        "--source",
        bus_path,
        "--events-to",
        bus_path,
        "--dead-letters-to",
        bus_path,
        "--checkpoint",
        folder.path,
    ]
    main(["parse", *path_args, "--once", "--number", "WEIGHT", "$.grams"])
    [value] = collect_sorted(
        FolderBus(folder / "bus").read([schemas.PARSED_TOPIC]), "msg_value"
    )
    assert json.loads(value)["valueNum"] == 13.5


def test_device_state_monitor_streams_from_event_folder(spark, folder):
    source = append_to_table(
        make_archive_df(spark, [make_event(at(0)), make_event(at(1))]),
        folder / "events",
    )
    table_dir = folder / "devices"
    path_args = [
        "--events",
        source,
        "--destination",
        table_dir.path,
        "--checkpoint",
        folder.path,
    ]
    main(["device-state", *path_args, "--once"])
    assert collect_sorted(
        device_table(spark, table_dir.path).read(), "last_seen", "events"
    ) == [(at(1), 2)]


def test_query_command_prints_results(spark, data_dir, capsys):
    main(["query", "worst_lines_by_yield", data_dir])
    assert "yield_rank" in capsys.readouterr().out
