"""Tests for each health check's passing and failing cases, the overall status and the quality gate."""

import json

import pytest

from closebell import schemas
from closebell.cli import main
from closebell.operators import quality
from closebell.operators.quality import Thresholds
from closebell.plans import monitoring
from closebell.queries import measures
from closebell.queries.health import quality_monitor
from closebell.sources.warehouse import Tables, Warehouse
from tests.builders import (
    TODAY,
    ago,
    make_bar,
    make_df,
    make_stock,
    values,
    write_tables,
)

HUNDRED_BARS = [make_bar(ago(days)) for days in range(5, 105)]


def report(spark, tmp_path, thresholds=quality.DEFAULT_THRESHOLDS, errors=0, **tables):
    tables_dir = write_tables(
        tmp_path, error_log=[{"error_id": n} for n in range(errors)], **tables
    )
    return monitoring.run_health_checks(Tables(spark, tables_dir), TODAY, thresholds)


def get_check_results(health_report):
    return [(check.status, check.measured) for check in health_report.checks]


def test_checks_pass_at_exact_thresholds(spark, tmp_path):
    stock_rows = [
        make_stock(1, "AAA"),
        make_stock(2, "GONE", is_active=False),
        make_stock(3, "UNSURE", is_active=None),
    ]
    health_report = report(
        spark, tmp_path, errors=100, fact_prices=HUNDRED_BARS, dim_stock=stock_rows
    )
    assert get_check_results(health_report) == [
        ("PASS", measured) for measured in (5, 100, 0, 0, 0, 100)
    ]
    assert [check.name for check in health_report.checks] == list(quality.CHECK_NAMES)
    assert (health_report.worst_status, health_report.ok, health_report.exit_code) == (
        "PASS",
        True,
        0,
    )


def test_all_checks_fail_or_warn_on_violations(spark, tmp_path):
    facts = [
        *[make_bar(ago(6))] * 3,
        make_bar(ago(7), 0),
        make_bar(ago(8), high=1),
        make_bar(ago(9), high=None),
    ]
    health_report = report(spark, tmp_path, errors=101, fact_prices=facts)
    assert get_check_results(health_report) == [
        ("FAIL", 6),
        ("FAIL", 6),
        ("FAIL", 2),
        ("FAIL", 1),
        ("FAIL", 2),
        ("WARN", 101),
    ]
    assert (health_report.worst_status, health_report.exit_code) == ("FAIL", 1)
    assert (
        "failed: freshness, row_volume, completeness, duplicates, price_sanity"
        in str(health_report)
    )
    assert json.loads(health_report.checks[0].metrics) == {
        "latest": "2026-06-24",
        "staleness_days": 6,
    }


def test_zero_thresholds_are_applied_and_warnings_do_not_fail_report(spark, tmp_path):
    health_report = report(
        spark,
        tmp_path,
        Thresholds(0, 0, 0),
        1,
        fact_prices=[make_bar(TODAY)],
        dim_stock=[make_stock(1, "AAA")],
    )
    assert (health_report.worst_status, health_report.ok, health_report.exit_code) == (
        "WARN",
        True,
        0,
    )


def test_empty_warehouse_fails_freshness_check(spark, tmp_path):
    assert get_check_results(report(spark, tmp_path))[:3] == [
        ("FAIL", None),
        ("FAIL", 0),
        ("FAIL", 3),
    ]


def test_completeness_truncates_detail_to_ten_tickers_but_outputs_all(
    spark, tmp_path, capsys
):
    tickers = [f"T{n:02d}" for n in range(12)]
    tables_dir = write_tables(
        tmp_path,
        dim_stock=[make_stock(n, ticker) for n, ticker in enumerate(reversed(tickers))],
    )
    for query, other_check_count in (measures.check_completeness, 0), (
        measures.quality_report,
        5,
    ):
        rows = query(spark, tables_dir).collect()
        completeness_rows = [row for row in rows if row.name == "completeness"]
        assert [row.missing_ticker for row in completeness_rows] == tickers and len(
            rows
        ) == 12 + other_check_count
        assert completeness_rows[0].measured == 12 and completeness_rows[
            0
        ].detail.endswith(f"{', '.join(tickers[:10])} and more")
    metrics = (
        quality_monitor(spark, tables_dir)
        .filter("name = 'completeness'")
        .first()
        .metrics
    )
    assert json.loads(metrics) == {"missing_count": 12, "missing": tickers}

    warehouse = Warehouse.copy_of(spark, tables_dir, tmp_path / "warehouse")
    assert main([warehouse.location, "check"], spark) == 1
    assert capsys.readouterr().out.splitlines()[-12:] == [
        f"no bars: {ticker}" for ticker in tickers
    ]
    assert sorted(values(warehouse.read("missing_tickers"), "ticker")) == tickers


@pytest.mark.parametrize(
    ("statuses", "facts", "reason"),
    [
        ([], 1, "no_run"),
        (["SUCCESS", "FAILED"], 0, "run_failed"),
        (["SUCCESS"], 0, "no_facts"),
        (["FAILED", "RUNNING"], 1, None),
        (["FAILED", None], 1, None),
    ],
)
def test_quality_gate_evaluates_latest_run(spark, statuses, facts, reason):
    runs_df = make_df(
        spark,
        schemas.INGEST_RUNS,
        [{"run_id": n, "status": status} for n, status in enumerate(statuses)],
    )
    result_df = quality.evaluate_quality_gate(
        runs_df, make_df(spark, schemas.FACT_PRICES, HUNDRED_BARS[:facts])
    )
    assert values(result_df, "passed", "reason") == [(reason is None, reason)]
