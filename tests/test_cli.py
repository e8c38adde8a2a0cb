"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from lakemill import cli
from tests.support.lakes import make_records


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a CLI command on the test SparkSession and return its exit code and parsed JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command_line):
        exit_code = cli.main(command_line.split())
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture
def places(make_lake, warehouse):
    lake = make_lake(
        tirou002=make_records("mcno", ("M1",), (None,)),
        tfacr200=make_records("vaty dued balc", (2025, "2025-08-01", 5)),
        tisfc001=make_records(
            "pdno osta timestamp",
            ("SFC1", 10, "2024-01-01"),
            ("SFC1", 80, "2024-02-01"),
        ),
    )
    return f"--lake {lake.path} --warehouse {warehouse.path}"


def test_sync_reports_each_job_and_exits_nonzero_on_failure(run, places, warehouse):
    exit_code, results = run(f"sync tirou002 unknown tisfc001 {places}")
    assert exit_code == 1
    assert [result["status"] for result in results] == ["SUCCESS", "FAILED", "SUCCESS"]

    exit_code, jobs = run(f"freshness --warehouse {warehouse.path}")
    assert (exit_code, len(jobs)) == (0, 28)
    assert {job["key"]: job["lastRows"] for job in jobs if job["lastSync"]} == {
        "tirou002": 2,
        "tisfc001": 2,
    }


def test_reconcile_finds_no_discrepancies_after_sync(run, places):
    _, (before,) = run(f"reconcile tisfc001 {places}")
    run(f"sync tisfc001 {places}")
    _, (after,) = run(f"reconcile tisfc001 {places}")
    assert (before["rows"], after["rows"]) == (1, 0)


def test_load_reports_target_and_quarantine_row_counts(run, warehouse, tmp_path):
    (tmp_path / "weights.csv").write_text("wght\n1\n2\nheavy\n")
    _, output = run(
        f"load weights csv {tmp_path}/weights.csv --schema wght:int --warehouse {warehouse.path}"
    )
    assert output == [
        {"table": "weights", "rows": 2},
        {"table": "weights_quarantine", "rows": 1},
    ]


def test_load_passes_options_to_the_reader(run, warehouse, tmp_path):
    (tmp_path / "sizes.csv").write_text("x;y\n1;2\n")
    run(
        f"load sizes csv {tmp_path}/sizes.csv --schema x:int,y:int --option sep=; --warehouse {warehouse.path}"
    )
    assert tuple(warehouse.table("sizes").read().first()) == ("csv", 1, 2)


def test_report_writes_output_table(run, places, warehouse):
    exit_code, (output,) = run(f"report closed_orders_still_planned {places}")
    assert (exit_code, output["rows"]) == (0, 1)
    assert warehouse.table("closed_orders_still_planned").count() == 1


@pytest.mark.parametrize(
    ("settings", "band"), [("", "days_over_90"), ("--set now=2025-08-02", "days_1_30")]
)
def test_report_uses_current_time_unless_overridden(
    run, places, warehouse, settings, band
):
    run(f"report receivables_ageing {places} {settings}")
    assert warehouse.table("receivables_ageing").read().first()[band] == 5


def test_report_lists_valid_parameters_on_unknown_parameter(run, places):
    with pytest.raises(SystemExit, match="it takes now"):
        run(f"report receivables_ageing {places} --set today=2025-08-02")


@pytest.mark.parametrize(
    ("name", "rows"), [("tisfc001", 1), ("production_status_changes", 2)]
)
def test_stream_processes_available_data_and_exits(run, places, name, rows):
    exit_code, (output,) = run(f"stream {name} {places}")
    assert (exit_code, output["rows"]) == (0, rows)


def test_stream_rejects_job_without_version_column(run, places):
    with pytest.raises(SystemExit, match="takes a version"):
        run(f"stream tirou002 {places}")


def test_snapshots_lists_current_and_unused_folders(spark, run, places, warehouse):
    for _ in range(2):
        run(f"sync tirou002 {places}")
    _, (output,) = run(f"snapshots original_tirou002 --warehouse {warehouse.path}")

    assert len(output["unused_folders"]) == 1
    assert spark.read.parquet(output["folder"]).count() == 3
