"""Tests for the revision, lateness, reconciliation and coverage reports on raw feed deliveries."""

import pytest

from closebell.operators import deliveries
from closebell.queries import feed as feed_queries
from closebell.sources.feed import to_raw_bars
from tests.builders import (
    NAN,
    TODAY,
    ago,
    make_timestamp,
    make_bar,
    bars,
    delivery,
    feed,
    stocks,
    sorted_values,
    values,
)
from tests.comparison import connect_duckdb


def test_revisions_deduplicate_deliveries_and_treat_nan_as_null(spark):
    rows = [
        *[delivery(1, volume=None, vwap=None)] * 2,
        delivery(2, close=96.0),
        delivery(3, volume=None, vwap=NAN),
        delivery(4, close=None),
        delivery(5, "BBB"),
        delivery(6, "BBB", prev_close=93.0),
    ]
    assert values(deliveries.find_revisions(to_raw_bars(feed(spark, rows)))) == [
        ("AAA", TODAY, 3, 2, 95.0, 95.0, None, None)
    ]


def test_lateness_uses_first_valid_arrival(spark):
    rows = [
        delivery(n, f"T{n}", ago(10), landed_at=make_timestamp(ago(10 - delay)))
        for n, delay in enumerate([-1, 0, 1, 7, 8])
    ]
    rows += [
        delivery(8, "T4", ago(10), close=None),
        delivery(9, "T1", ago(10), landed_at=make_timestamp(TODAY)),
    ]
    assert values(deliveries.summarize_lateness(to_raw_bars(feed(spark, rows)))) == [
        (ago(10), 5, 1, 1, 2, 1, 8)
    ]


def test_reconciliation_ignores_stored_bars_outside_feed_date_range(spark):
    feed_values = {"open": 92, "high": 100, "low": 90, "vwap": None, "volume": 10_000}
    stored_rows = [make_bar(ago(days), 95, **feed_values) for days in (9, 5, 4, 3, 2)]
    feed_rows = [
        delivery(1, day=ago(5), vwap=None, close=95.00004),
        delivery(2, day=ago(3)),
        delivery(3, day=ago(2), vwap=1e9),
        delivery(4, "NEW"),
    ]
    mismatches_df = deliveries.reconcile_feed(
        to_raw_bars(feed(spark, feed_rows)), bars(spark, stored_rows), stocks(spark)
    )
    assert sorted_values(mismatches_df, "ticker", "trade_date", "outcome") == [
        ("AAA", ago(4), "stored_only"),
        ("AAA", ago(3), "differs"),
        ("AAA", ago(2), "differs"),
        ("NEW", TODAY, "feed_only"),
    ]


def test_coverage_estimates_are_within_tolerance_of_exact_counts(spark, data_dir):
    exact = sorted(
        connect_duckdb(data_dir).sql(feed_queries.EXACT_FEED_COVERAGE_SQL).fetchall()
    )
    estimated = sorted_values(feed_queries.approx_feed_coverage(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.03, abs=1) for row in exact
    ]


def test_coverage_uses_seven_day_lookback_and_drops_only_null_keys(spark):
    rows = [
        delivery(1, day=ago(8)),
        *[delivery(2, "", ago(7), close=None)] * 3,
        delivery(3, ""),
        delivery(4, None, ago(3)),
        delivery(5, bar_ts=None),
    ]
    coverage_df = deliveries.estimate_coverage(to_raw_bars(feed(spark, rows)))
    assert sorted_values(coverage_df) == [
        (ago(8), 1, 1, 1),
        (ago(7), 4, 2, 2),
        (TODAY, 4, 1, 2),
    ]
