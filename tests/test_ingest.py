"""Tests for price bar ingestion: stored rows, audit records and failure handling."""

from decimal import Decimal
from functools import partial

import pytest

from closebell.operators.snapshot import build_stock_snapshot
from closebell.plans import ingest, maintenance, monitoring, views, workflows
from closebell.plans.runs import IngestFailed
from closebell.schemas import PRICE_FEED
from closebell.sources.feed import read_feed
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    ago,
    make_timestamp,
    make_bar,
    delivery,
    feed,
    sorted_values,
    values,
    watchlist,
    write_tables,
)

AUDIT_COLUMNS = (
    "run_id",
    "status",
    "tickers_fetched",
    "rows_fetched",
    "rows_inserted",
    "rows_rejected",
)


@pytest.fixture
def warehouse(spark, tmp_path):
    runs = [{"run_id": 7, "run_timestamp": make_timestamp(ago(1)), "status": "SUCCESS"}]
    tables_dir = write_tables(
        tmp_path / "tables", fact_prices=[make_bar(ago(1), 90)], ingest_runs=runs
    )
    return Warehouse.copy_of(spark, tables_dir, tmp_path / "warehouse")


def make_ingest_args(warehouse, *rows):
    spark = warehouse.spark
    return (
        warehouse,
        lambda: feed(spark, rows),
        watchlist(spark, "AAA", "BBB", "NEW"),
        TODAY,
    )


def make_unreadable_feed_args(warehouse):
    def failing_reader():
        raise OSError("the feed is unreachable")

    return warehouse, failing_reader, watchlist(warehouse.spark, "AAA"), TODAY


def fail(*_):
    raise RuntimeError("broken on purpose")


def read_new_audit_rows(warehouse, *columns):
    return sorted_values(warehouse.read("ingest_runs").filter("run_id > 7"), *columns)


def test_ingest_deduplicates_to_first_valid_record_and_logs_all_rejects(warehouse):
    rows = [
        *[delivery(1, close=None)] * 2,
        delivery(3, close=96.0),
        *[delivery(2, close=95.00005, volume=None)] * 2,
        delivery(4, day=ago(1), open=1e12),
        delivery(5, "NEW"),
        delivery(6, "CCC"),
    ]
    first_run, _ = (
        ingest.ingest_feed(*make_ingest_args(warehouse, *rows)) for _ in range(2)
    )
    assert first_run.rows_unresolved == 1
    assert read_new_audit_rows(warehouse, *AUDIT_COLUMNS) == [
        (8, "PARTIAL", 3, 7, 1, 2),
        (9, "PARTIAL", 3, 7, 0, 2),
    ]
    stored_rows = sorted_values(warehouse.bars(), "trade_date", "close", "volume")
    assert stored_rows == [(ago(1), 90, 1000), (TODAY, Decimal("95.0001"), None)]
    errors_df = warehouse.read("error_log")
    assert sorted_values(errors_df, "run_id") == [8, 8, 9, 9]
    assert len(set(values(errors_df, "error_id"))) == 4 and None not in values(
        errors_df, "logged_at"
    )
    assert len(set(values(warehouse.facts(), "price_id"))) == 2
    assert values(
        warehouse.read("mv_stock_snapshot").filter("ticker = 'AAA'"), "latest_date"
    ) == [TODAY]


def test_run_goes_from_running_to_success_despite_snapshot_error(
    warehouse, monkeypatch
):
    monkeypatch.setattr(ingest, "update_snapshot", fail)
    audit_rows_before_insert = []
    ingest.ingest_feed(
        *make_ingest_args(warehouse, delivery(1), delivery(2, "BBB")),
        tickers=["BBB"],
        before_insert=lambda run: audit_rows_before_insert.extend(
            read_new_audit_rows(warehouse, *AUDIT_COLUMNS)
        ),
    )
    assert audit_rows_before_insert == [(8, "RUNNING", None, None, None, None)]
    assert read_new_audit_rows(warehouse, *AUDIT_COLUMNS) == [
        (8, "SUCCESS", 1, 1, 1, 0)
    ]


def test_report_does_not_use_stale_snapshot(warehouse, monkeypatch):
    monkeypatch.setattr(ingest, "update_snapshot", fail)
    top_performers_df = workflows.ingest_then_report(
        *make_ingest_args(warehouse, delivery(close=99.0))
    )
    assert values(top_performers_df)[0] == (1, "AAA", 10.0)


def test_ingest_succeeds_after_cache_is_cleared(warehouse):
    ingest.ingest_feed(
        *make_ingest_args(warehouse, delivery()),
        before_insert=lambda run: warehouse.spark.catalog.clearCache(),
    )
    assert read_new_audit_rows(warehouse, *AUDIT_COLUMNS) == [
        (8, "SUCCESS", 3, 1, 1, 0)
    ]


def test_empty_ticker_list_loads_no_rows(warehouse):
    ingest.ingest_feed(*make_ingest_args(warehouse, delivery()), tickers=[])
    assert read_new_audit_rows(warehouse, *AUDIT_COLUMNS) == [
        (8, "SUCCESS", 0, 0, 0, 0)
    ]


def test_price_overflow_fails_run_but_logs_rejects(warehouse):
    rows = [delivery(1, high=1e8), delivery(2, "BBB"), delivery(3, close=0.0)]
    with pytest.raises(IngestFailed, match="overflows"):
        ingest.backfill(*make_ingest_args(warehouse, *rows))
    assert read_new_audit_rows(warehouse, *AUDIT_COLUMNS) == [(8, "FAILED", 3, 3, 0, 1)]
    assert (warehouse.facts().count(), warehouse.read("error_log").count()) == (1, 1)


@pytest.mark.parametrize("days", [0, 3651])
def test_backfill_rejects_days_out_of_range(warehouse, days):
    with pytest.raises(ValueError, match="between 1 and 3650"):
        ingest.backfill(*make_ingest_args(warehouse), days)


def test_failed_ingest_is_audited_aborts_report_and_fails_quality_gate(warehouse):
    with pytest.raises(IngestFailed):
        workflows.ingest_then_report(*make_unreadable_feed_args(warehouse))
    assert read_new_audit_rows(
        warehouse, "status", "rows_fetched", "error_message"
    ) == [("FAILED", 0, "the feed is unreachable")]
    with pytest.raises(monitoring.GateClosed, match="run_failed"):
        monitoring.enforce_quality_gate(warehouse)


def test_health_checks_run_and_alert_after_failed_ingest(warehouse):
    alerts = []

    def failing_alert(message):
        alerts.append(message)
        raise ConnectionError("nobody is listening")

    run, report = workflows.ingest_then_check(
        *make_unreadable_feed_args(warehouse), failing_alert
    )
    assert (run.status, report.failed_checks) == ("FAILED", "row_volume, completeness")
    assert alerts == [str(report)]


def test_health_check_exception_does_not_fail_job(warehouse, monkeypatch):
    monkeypatch.setattr(monitoring, "health_checks", fail)
    assert monitoring.try_run_health_checks(warehouse, TODAY) is None


def test_files_are_ingested_in_filename_and_line_order(warehouse, tmp_path, caplog):
    header = "SYMBOL,SERIES,DATE,OPEN,HIGH,LOW,CLOSE,VWAP,VOLUME"
    line_template = "BBB,EQ,2026-06-29T18:30:00.000Z,1,9,1,{},1,5"
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "1.csv").write_bytes(
        "\r\n".join([header, *map(line_template.format, ["-", "", 3, 2])]).encode()
    )
    (input_dir / "2.csv").write_text("\n".join([header, line_template.format(1)]))
    # Simulate an HTML error page received instead of a CSV file.
    (input_dir / "3.csv").write_text("<html>busy</html>")
    ingest.ingest_files(warehouse, str(input_dir), TODAY)
    assert read_new_audit_rows(warehouse, *AUDIT_COLUMNS) == [
        (8, "PARTIAL", 1, 4, 1, 1)
    ]
    assert values(warehouse.facts().filter("stock_id = 2"), "close") == [3]
    assert "skipped 1 files and 1 lines" in caplog.text
    second_run = ingest.ingest_files(warehouse, str(input_dir), TODAY)
    assert (second_run.files_skipped, second_run.records_skipped) == (1, 1)
    assert sorted_values(warehouse.read("skipped_input").drop("file_id")) == [
        ("1.csv", 2, "bad_price", line_template.format("-")),
        ("3.csv", 0, "missing_columns", "<html>busy</html>"),
    ]


def test_reported_insert_count_matches_stored_rows_after_truncate(warehouse):
    for _ in range(2):
        for table_name in "fact_prices", "error_log", "ingest_runs":
            warehouse.table(table_name).truncate()
        run = ingest.ingest_feed(*make_ingest_args(warehouse, delivery()))
        assert (
            run.run_id,
            run.status,
            run.rows_inserted,
            warehouse.facts().count(),
        ) == (1, "SUCCESS", 1, 1)


def test_incremental_snapshot_matches_full_refresh_and_part_count_is_bounded(
    warehouse, monkeypatch
):
    maintenance.refresh_snapshot(warehouse, ago(2))
    monkeypatch.setattr(maintenance, "refresh_snapshot", fail)
    monkeypatch.setattr(ingest, "MAX_PARTS", 2)
    batches = [
        (ago(2), [delivery(1, "BBB", ago(450))]),
        (TODAY, [delivery(2, "BBB", ago(470), close=99.0)]),
        (TODAY, [delivery(3, day=ago(20))]),
    ]
    for run_date, rows in batches:
        run = ingest.ingest_feed(
            *make_ingest_args(warehouse, *rows)[:-1], run_date, lookback_days=490
        )
        assert run.snapshot_refreshed and run.rows_inserted == 1
        full_snapshot_df = build_stock_snapshot(
            warehouse.bars(), warehouse.stocks(), run_date
        )
        assert sorted_values(warehouse.read("mv_stock_snapshot")) == sorted_values(
            full_snapshot_df
        )
        assert all(
            warehouse.table(name).part_count() <= 2
            for name in ("fact_prices", "error_log", "ingest_runs")
        )


def test_ticker_report_pushes_filters_down_to_fact_scan(warehouse):
    ingest.ingest_feed(*make_ingest_args(warehouse, delivery(1), delivery(2, "BBB")))
    spark = warehouse.spark.newSession()
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    views.publish_views(Warehouse(spark, warehouse.location), TODAY)
    report_df = spark.sql(
        "SELECT * FROM fn_ticker_report('AAA', '2026-06-01', '2026-06-30')"
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "fact_prices" in line]
    assert any(
        "EqualTo(ticker,AAA)" in scan and "GreaterThanOrEqual(trade_date" in scan
        for scan in scans
    )
    assert all(
        "EqualTo(ticker,AAA)" in scan or "IsNull(ticker)" in scan for scan in scans
    )
    assert values(report_df, "close", "ma_7d") == [(90, 90.0), (95, 92.5)]


def test_run_counts_malformed_records_and_missing_ids(warehouse, tmp_path, caplog):
    # The last two lines are intentionally malformed.
    line = ",2026-06-30T17:00:00,AAA,EQ,2026-06-29T18:30:00,92,100,90,95,94,95,10,"
    lines = [",".join(PRICE_FEED.names), line, line.replace(",92,", ",n/a,"), line[:-8]]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    reader = partial(read_feed, warehouse.spark, str(tmp_path / "feed.csv"), "csv")
    run = ingest.ingest_feed(
        warehouse, reader, watchlist(warehouse.spark, "AAA"), TODAY
    )
    assert (
        run.rows_fetched,
        run.rows_without_id,
        run.files_skipped,
        run.records_skipped,
    ) == (1, 1, 0, 2)
    assert (
        sorted_values(warehouse.facts(), "close") == [90, 95]
        and "2 records skipped" in caplog.text
    )


def test_ingest_reads_source_only_once(no_broadcast, warehouse):
    rows_read = no_broadcast.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed_df = feed(no_broadcast, [delivery(1), delivery(2, close=None)]).mapInArrow(
        count_rows, PRICE_FEED
    )
    reopened_warehouse = Warehouse(no_broadcast, warehouse.location)
    run = ingest.ingest_feed(
        reopened_warehouse, lambda: feed_df, watchlist(no_broadcast, "AAA"), TODAY
    )
    assert (run.rows_inserted, run.rows_rejected, rows_read.value) == (1, 1, 2)
