"""The jobs from the command line, starting from a CSV export. The chat question is made up for the test."""

from __future__ import annotations

import inspect
import json
import logging
from pathlib import Path

import pytest

from forkline.cli.commands import COMMANDS
from forkline.cli.main import main
from forkline.operators.events import decode
from forkline.schemas import DEFAULT_TOPIC
from forkline.sources.brokers import FolderBroker
from tests.support import assert_same_rows, export_bytes, make_record, collect_rows

RECORDS = [
    make_record(
        restaurant_name="Café Böhm",
        aggregate_rating="4.8",
        cuisines="North Indian, Soup",
    ),
    make_record(city="Brill", average_cost_for_two="1,200"),
    make_record(restaurant_name="Pie Hut", average_cost_for_two="200", votes="3"),
]


@pytest.fixture
def output(spark, tmp_path, monkeypatch) -> str:
    """Write a CSV export, set the input and output path environment variables, and return the output directory."""
    (tmp_path / "export.csv").write_bytes(export_bytes(RECORDS))
    monkeypatch.setenv("FORKLINE_LISTINGS", str(tmp_path / "export.csv"))
    monkeypatch.setenv("FORKLINE_OUTPUT", str(tmp_path / "out"))
    return str(tmp_path / "out")


@pytest.mark.parametrize("command", COMMANDS)
def test_command_matches_job_signature_and_has_help(command, capsys):
    job, *arguments = COMMANDS[command]
    inspect.signature(job).bind(*arguments)
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert inspect.getdoc(job) in capsys.readouterr().out


def test_missing_path_exits_with_usage_error(capsys, monkeypatch):
    monkeypatch.delenv("FORKLINE_LISTINGS", raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(["home"])
    assert "--listings" in capsys.readouterr().err


def test_report_registers_view_and_overwrites_previous_output(spark, output, tmp_path):
    main(["insights-report"])
    assert collect_rows(
        spark.sql("SELECT avg_cost FROM restaurants WHERE city = 'Brill'")
    ) == [(1200.0,)]

    (tmp_path / "newer.csv").write_bytes(export_bytes([make_record(city="Cörn")]))
    main(["insights-report", "--listings", str(tmp_path / "newer.csv")])
    report = collect_rows(
        spark.read.parquet(f"{output}/insights_report"), "section", "label"
    )
    assert sorted(report) == [("cities", "Cörn"), ("cuisines", "Soup")]


def test_empty_export_produces_empty_report(output, tmp_path, capsys):
    (tmp_path / "export.csv").write_bytes(export_bytes([]))
    main(["cuisine-report"])
    assert "popularity" not in capsys.readouterr().out


def test_single_requests_are_answered_and_publish_events(spark, output, capsys, caplog):
    main(
        [
            "recommend",
            "--recommend-requests",
            json.dumps({"city": "Alby", "budget": 600, "min_rating": 4.5}),
        ]
    )
    assert "Café Böhm" in capsys.readouterr().out
    main(["answer", "--chat-questions", json.dumps({"question": "Anything cheap?"})])
    main(
        [
            "publish",
            "--outbox-events",
            json.dumps({"event_type": "recommendation", "payload": {"city": "Typed"}}),
        ]
    )

    events_df = decode(FolderBroker(f"{output}/topics").read(spark, DEFAULT_TOPIC))
    assert_same_rows(
        collect_rows(
            events_df, "kind", "city", "budget", "results", "query", "response"
        ),
        [
            ("recommendation", "Alby", 600.0, 1.0, None, None),
            ("chat_query", None, None, None, "Anything cheap?", "Pie Hut"),
            ("recommendation", "Typed", None, None, None, None),
        ],
    )
    with caplog.at_level(logging.INFO, "forkline"):
        main(["route"])
    assert (
        "Update trending restaurants: 1 recommendations for Alby"
        in capsys.readouterr().out
    )
    assert "Rejected 0 messages" in caplog.text


def test_watch_prints_events_once_sending_is_enabled(spark, output):
    for city, send_events in (("Held", "OFF"), ("Prompt", "yes")):
        assert not Path(output, "topics").exists()
        event_json = json.dumps(
            {"event_type": "recommendation", "payload": {"city": city}}
        )
        main(["publish", "--outbox-events", event_json, "--send-events", send_events])

    # The console sink prints from the JVM, so redirect Scala's Console to capture it.
    console = spark._jvm.scala.Console
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    set_stdout = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$").setOutDirect
    original_stdout = console.out()
    set_stdout(spark._jvm.java.io.PrintStream(buffer, True))
    try:
        main(["watch"])
    finally:
        set_stdout(original_stdout)
    assert [
        buffer.toString().count(text) for text in ("predicted_rating", "Held", "Prompt")
    ] == [1, 1, 1]


def test_runs_query_by_name(spark, output, data_root, capsys):
    main(["queries"])
    assert "graph_vertices" in capsys.readouterr().out
    main(
        [
            "query",
            "--name",
            "graph_vertices",
            "--data",
            f"{data_root}/sf0.001",
            "--rows",
            "0",
        ]
    )
    assert spark.read.parquet(f"{output}/graph_vertices").columns == ["id", "type"]
