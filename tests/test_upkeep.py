"""Tests for warehouse setup, the stock and date dimensions, the audit trail and error log retention."""

from datetime import date, datetime, timedelta

import pytest

from closebell import schemas
from closebell.operators import audit
from closebell.operators.dimensions import with_merge_outcome
from closebell.plans import maintenance, setup
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    NAN,
    TODAY,
    ago,
    make_timestamp,
    make_bar,
    make_calendar_day,
    make_watchlist_entry,
    make_df,
    make_stock,
    sorted_values,
    values,
    write_tables,
)


def make_warehouse(spark, tmp_path, **tables):
    return Warehouse.copy_of(
        spark, write_tables(tmp_path / "tables", **tables), tmp_path / "warehouse"
    )


def test_setup_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    watchlist_df = make_df(
        spark,
        schemas.WATCHLIST,
        [
            make_watchlist_entry(1, "AAA"),
            make_watchlist_entry(2, "BBB"),
            make_watchlist_entry(3, None),
        ],
    )
    states = []
    for _ in range(2):
        assert setup.set_up_warehouse(warehouse, watchlist_df, TODAY) == (2, 1)
        states.append(
            [
                sorted_values(warehouse.read(name))
                for name in (*schemas.CORE_TABLES, schemas.SNAPSHOT_TABLE)
            ]
        )
    assert list(map(len, states[0])) == [2, 2557, 0, 0, 0, 2]
    assert states[0] == states[1]


def test_watchlist_merge_upserts_attributes_without_deleting_stocks(spark, tmp_path):
    existing_stocks = [
        make_stock(5, "AAA", is_active=None, created_at=make_timestamp(ago(9))),
        make_stock(6, "BBB", sector=None),
        make_stock(9, "CCC"),
    ]
    warehouse = make_warehouse(spark, tmp_path, dim_stock=existing_stocks)
    watchlist_rows = [
        make_watchlist_entry(2, "AAA", sector=None),
        make_watchlist_entry(1, "AAA", sector="Older"),
        make_watchlist_entry(3, "AAA", exchange=None),
        make_watchlist_entry(4, "BBB", sector=None),
        make_watchlist_entry(5, "CCC", company_name=None),
        make_watchlist_entry(6, "aaa"),
    ]
    before_df = warehouse.stocks()
    watchlist_df = make_df(spark, schemas.WATCHLIST, watchlist_rows)
    assert setup.merge_watchlist(warehouse, watchlist_df) == (3, 2)
    merged_df = with_merge_outcome(warehouse.stocks(), before_df, watchlist_df)
    assert sorted_values(merged_df, "ticker", "sector", "is_active", "outcome") == [
        ("AAA", None, None, "updated"),
        ("BBB", None, True, "unchanged"),
        ("CCC", "Metals", True, "unlisted"),
        ("aaa", "Metals", True, "inserted"),
    ]
    *existing_rows, (new_id, created_at) = sorted_values(
        warehouse.stocks(), "stock_id", "created_at"
    )
    assert (
        existing_rows == [(5, make_timestamp(ago(9))), (6, None), (9, None)]
        and new_id > 9
        and created_at
    )


def test_extend_calendar_inserts_only_missing_dates(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, dim_date=[make_calendar_day(date(2020, 12, 31), date_id=40)]
    )
    inserted_df = setup.extend_calendar(warehouse, date(2020, 12, 31), date(2021, 1, 2))
    assert sorted_values(inserted_df) == [
        (42, date(2021, 1, 1), "Friday", 53, 1, 1, 2021, False, False),
        (43, date(2021, 1, 2), "Saturday", 53, 1, 1, 2021, True, False),
    ]
    assert (
        setup.extend_calendar(warehouse, date(2020, 12, 31), date(2021, 1, 2)).collect()
        == []
    )


def test_calendar_is_extended_to_year_end_when_today_is_not_covered(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    for today, expected_max_date in (
        (TODAY, TODAY),
        (date(2027, 1, 4), date(2027, 12, 31)),
    ):
        setup.ensure_calendar_coverage(warehouse, today)
        assert max(values(warehouse.calendar(), "full_date")) == expected_max_date


def test_marks_weekdays_without_bars_as_holidays_within_traded_date_range(
    spark, tmp_path
):
    holiday_flags = {24: None, 25: True, 26: False, 27: True, 29: None, 30: True}
    calendar_rows = [
        make_calendar_day(date(2026, 6, day), is_holiday=flag)
        for day, flag in holiday_flags.items()
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_date=calendar_rows,
        fact_prices=[make_bar(date(2026, 6, 25)), make_bar(date(2026, 6, 29))],
    )
    maintenance.mark_holidays(warehouse)
    assert values(warehouse.calendar().orderBy("full_date"), "is_holiday") == [
        None,
        False,
        True,
        False,
        False,
        True,
    ]


def test_purges_only_errors_logged_before_retention_cutoff(spark, tmp_path):
    now = datetime(2026, 6, 30, 16)
    cutoff = datetime(2026, 4, 1, 16)
    timestamps = [cutoff - timedelta(microseconds=1), cutoff, None, now]
    errors = [
        {"error_id": i, "logged_at": logged_at, "trade_date": ago(400)}
        for i, logged_at in enumerate(timestamps)
    ]
    warehouse = make_warehouse(spark, tmp_path, error_log=errors)
    with pytest.raises(ValueError, match="retention"):
        maintenance.run_maintenance(warehouse, now, 0)
    assert (
        maintenance.run_maintenance(warehouse, now),
        maintenance.purge_errors(warehouse, now),
    ) == (1, 0)
    assert sorted_values(warehouse.read("error_log"), "error_id") == [1, 2, 3]
    assert warehouse.read(schemas.SNAPSHOT_TABLE).count() == 3


def test_merge_reports_applies_latest_report_and_inserts_orphans_as_runs(spark):
    def make_report(report_id, run_id, hour, status):
        return {
            "report_id": report_id,
            "run_id": run_id,
            "reported_at": make_timestamp(TODAY, hour),
            "status": status,
        }

    runs = [
        {
            "run_id": n,
            "run_timestamp": make_timestamp(TODAY, 1),
            "status": "SUCCESS",
            "rows_fetched": 5,
        }
        for n in (1, 2)
    ]
    reports = [
        make_report(9, 1, 2, "PARTIAL"),
        make_report(3, 1, 3, "FAILED"),
        make_report(4, 1, 3, None),
        make_report(5, 3, 3, "FAILED"),
        *[make_report(8, None, 4, "PARTIAL")] * 2,
        make_report(6, None, 5, "SUCCESS"),
    ]
    merged_df = audit.merge_reports(
        make_df(spark, schemas.INGEST_RUNS, runs),
        make_df(spark, schemas.RUN_REPORTS, reports),
        3,
    )
    assert sorted_values(
        merged_df, "run_id", "run_timestamp", "status", "rows_fetched"
    ) == [
        (1, make_timestamp(TODAY, 1), None, None),
        (2, make_timestamp(TODAY, 1), "SUCCESS", 5),
        (3, make_timestamp(TODAY, 5), "SUCCESS", None),
        (4, make_timestamp(TODAY, 4), "PARTIAL", None),
    ]


def test_weekly_health_ignores_missing_durations_and_counters(spark):
    durations = [(0, 1.0), (0, 4.0), (1, NAN), (1, None), (2, None)]
    runs = [
        {"run_timestamp": make_timestamp(ago(days)), "duration_seconds": seconds}
        for days, seconds in durations
    ]
    weekly_df = audit.summarize_weekly_health(make_df(spark, schemas.INGEST_RUNS, runs))
    assert sorted_values(
        weekly_df, "week_start", "runs", "rows_fetched", "reject_pct", "median_seconds"
    ) == [
        (date(2026, 6, 22), 1, 0, None, None),
        (date(2026, 6, 29), 4, 0, None, 2.5),
    ]
