"""End-to-end tests of the CLI, covering the daily workflow on a small warehouse."""

import json

import pytest

from closebell import schemas
from closebell.cli import main
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    ago,
    make_timestamp,
    delivery,
    make_watchlist_entry,
    values,
    write,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command on the test warehouse and returns its exit code and stdout."""

    def run_command(*args):
        exit_code = main(
            [str(tmp_path / "warehouse"), *args, "--today", "2026-06-30"], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_setup_ingest_check_and_query(run, tmp_path):
    watchlist_args = (
        "--watchlist",
        write(
            tmp_path / "watchlist.parquet",
            schemas.WATCHLIST,
            [make_watchlist_entry(1, "AAA")],
        ),
    )
    feed_path = write(
        tmp_path / "feed.parquet",
        schemas.PRICE_FEED,
        [delivery(1, day=ago(20), close=76.0), delivery(2)],
    )
    assert run("check")[0] == 1
    assert run("setup", *watchlist_args)[0] == 0
    assert run("gate")[0] == 1
    assert run("ingest", "--feed", str(tmp_path / "nowhere"), *watchlist_args)[0] == 1
    exit_code, output = run(
        "backfill", "--feed", feed_path, *watchlist_args, "--days", "30"
    )
    assert exit_code == 0 and "run 2 SUCCESS: 2 rows fetched, 2 inserted" in output
    assert run("gate")[0] == 0
    exit_code, output = run("check")
    assert exit_code == 1 and "failed: row_volume" in output
    assert run("check", "--min-rows", "0", "--max-staleness-days", "0")[0] == 0
    quote = json.loads(run("quote", "aaa")[1])
    assert (quote["latest_date"], quote["latest_close"], quote["return_30d_pct"]) == (
        "2026-06-30",
        95.0,
        25.0,
    )
    assert "fact_prices/00000002-add-run-2" in run("compact", "--max-parts", "1")[1]
    assert [
        json.loads(line)["ma_7d"] for line in run("history", "AAA")[1].splitlines()
    ] == [76.0, 85.5]


def test_stream_recover_and_export(run, spark, tmp_path):
    warehouse = Warehouse.copy_of(
        spark, write_tables(tmp_path / "tables"), tmp_path / "warehouse"
    )
    write(
        tmp_path / "landing" / "1.parquet",
        schemas.PRICE_FEED,
        [delivery(1, day=ago(4)), delivery(2, close=171.0)],
    )
    report = {
        "report_id": 1,
        "run_id": 1,
        "reported_at": make_timestamp(TODAY),
        "status": "SUCCESS",
    }
    assert (
        run(
            "stream",
            str(tmp_path / "landing"),
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        )[0]
        == 0
    )
    assert run("replay-errors", "--max-move", "1.0") == (0, "1 bars recovered\n")
    assert (
        run(
            "merge-reports",
            write(tmp_path / "reports.parquet", schemas.RUN_REPORTS, [report]),
        )[0]
        == 0
    )
    assert values(warehouse.read("ingest_runs"), "run_id", "status") == [(1, "SUCCESS")]
    assert run("mark-holidays")[0] == 0
    assert values(warehouse.calendar().filter("is_holiday"), "full_date") == [ago(1)]
    query = "SELECT return_30d_pct FROM mv_stock_snapshot WHERE ticker = 'AAA'"
    assert run("sql", query, "--output", str(tmp_path / "answer"))[0] == 0
    assert values(spark.read.json(str(tmp_path / "answer"))) == [(80.0,)]


def test_rejects_out_of_range_retention_before_running(capsys):
    with pytest.raises(SystemExit):
        main(["anywhere", "maintain", "--retention-days", "3651"])
    assert "between 1 and 3650" in capsys.readouterr().err
