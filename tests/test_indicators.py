"""Tests for per-stock technical indicators and events, using price series with known results."""

import random
from datetime import date

import pytest

from closebell.operators import history, indicators, smoothing
from tests.builders import (
    TODAY,
    ago,
    make_bar,
    bars,
    make_price_series,
    make_stock,
    stocks,
    sorted_values,
    values,
)

SERIES = {
    "RISING": range(1, 201),
    "DIP": [100, 110, 120, 90, 95],
    "SHORT": range(1, 31),
    "HOLED": [None, 10, 12],
    "FLAT": [50] * 50,
    "ZERO": [-1, 0, 4, 2, 3],
    "BLANK": [None],
}

EXPECTED = {
    "RISING": {
        "data_points": 200,
        "latest_close": 200,
        "sma_20": 190.5,
        "sma_50": 175.5,
        "sma_200": 100.5,
        "trend_vs_sma_50": "above",
        "return_1m_pct": 11.73,
        "return_3m_pct": 45.99,
        "return_6m_pct": 170.27,
        "max_drawdown_pct": 0,
    },
    "DIP": {
        "latest_close": 95,
        "max_drawdown_pct": -25,
        "sma_20": None,
        "annualized_volatility_pct": 265.39,
    },
    "SHORT": {
        "sma_20": 20.5,
        "sma_50": None,
        "trend_vs_sma_50": None,
        "return_1m_pct": 233.33,
        "return_3m_pct": None,
    },
    "HOLED": {
        "data_points": 2,
        "latest_close": 12,
        "annualized_volatility_pct": None,
        "as_of": TODAY,
    },
    "FLAT": {
        "annualized_volatility_pct": 0,
        "max_drawdown_pct": 0,
        "trend_vs_sma_50": "above",
    },
    "ZERO": {"max_drawdown_pct": -50, "annualized_volatility_pct": 1212.44},
    "BLANK": {
        "data_points": 0,
        "latest_close": None,
        "max_drawdown_pct": None,
        "as_of": None,
    },
}


@pytest.fixture(scope="module")
def technicals(spark):
    rows = [
        row
        for n, closes in enumerate(SERIES.values())
        for row in make_price_series(closes, n)
    ]
    stocks_df = stocks(
        spark, [make_stock(n, ticker) for n, ticker in enumerate(SERIES)]
    )
    return {
        row.ticker: row
        for row in indicators.compute_market_technicals(
            bars(spark, reversed(rows)), stocks_df
        ).collect()
    }


@pytest.mark.parametrize("ticker", SERIES)
def test_technicals_match_expected_values(technicals, ticker):
    assert {name: technicals[ticker][name] for name in EXPECTED[ticker]} == EXPECTED[
        ticker
    ]


def test_trend_is_null_when_sma_50_is_not_requested(spark):
    result = indicators.technicals(
        bars(spark, make_price_series([1] * 59 + [1.0001])), lengths=[2]
    )
    assert values(result, "sma_2", "trend_vs_sma_50") == [(1.0001, None)]


def test_report_averages_allow_partial_windows(spark):
    averages_df = indicators.with_report_averages(
        bars(spark, make_price_series([10, 10.01, 30, 1, 1, 1, 1, 1]))
    )
    assert values(averages_df.orderBy("trade_date"), "ma_7d") == [
        10,
        10.01,
        16.67,
        12.75,
        10.4,
        8.84,
        7.72,
        6.43,
    ]


def test_indicator_history_has_no_lookahead_bias(spark):
    rows = make_price_series([100 + (n * 7) % 13 for n in range(60)])
    partial_history, full_history = (
        sorted_values(indicators.indicator_history(bars(spark, subset)))
        for subset in (rows[:40], rows)
    )
    assert full_history[:40] == partial_history


def test_ema_state_persists_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    closes_by_stock = {
        1: [5, 0, -2, 8, 9, 9, 3, 7, 1],
        2: [4],
        3: [6, 2],
        4: [1, 2, 3, 4, 5],
    }
    expected = []
    for prices in closes_by_stock.values():
        ema = prices[0]
        expected += [ema := 0.4 * close + 0.6 * ema for close in prices]
    rows = [
        row
        for stock_id, prices in closes_by_stock.items()
        for row in make_price_series(prices, stock_id)
    ]
    stocks_df = stocks(session, [make_stock(n, f"T{n}") for n in closes_by_stock])
    ema_df = smoothing.compute_exponential_averages(
        bars(session, rows), stocks_df, [4]
    ).orderBy("ticker", "trade_date")
    assert values(ema_df, "ema_4") == pytest.approx(expected)


def test_trend_changes_exclude_initial_trend(spark):
    changes_df = history.trend_changes(
        bars(spark, make_price_series([10] * 51 + [9, 9, 11]))
    )
    assert sorted_values(changes_df, "trade_date", "trend", "bars_held") == [
        (ago(2), "below", 2),
        (TODAY, "above", 1),
    ]


def test_drawdown_spans_last_peak_to_recovery(spark):
    episodes_df = history.drawdown_episodes(
        bars(spark, make_price_series([10, 10, 8, 0, 8, 9, 10, 7]))
    )
    assert sorted_values(episodes_df.drop("stock_id")) == [
        (ago(6), 10, ago(5), 8, ago(1), 3, -20),
        (ago(1), 10, TODAY, 7, None, 1, -30),
    ]


def test_breakouts_match_brute_force_lookback(spark):
    rng = random.Random(1)
    prices = [None, *range(1, 30)]
    rows = [
        make_bar(ago(n), high=rng.choice(prices), low=rng.choice(prices))
        for n in rng.sample(range(400), 200)
    ]
    expected = []
    for row in rows:
        lookback_rows = [
            other
            for other in rows
            if 1 <= (row["trade_date"] - other["trade_date"]).days <= 7
        ]
        for side, agg_fn in (("high", max), ("low", min)):
            prior_extreme = agg_fn(
                (other[side] for other in lookback_rows if other[side]), default=None
            )
            if (
                prior_extreme
                and row[side]
                and agg_fn(row[side], prior_extreme) != prior_extreme
            ):
                expected.append((1, row["trade_date"], side, row[side], prior_extreme))
    assert sorted_values(history.range_breakouts(bars(spark, rows), days=7)) == sorted(
        expected
    )


def test_period_bars_keep_null_open_and_exclude_null_vwap_from_weighting(spark):
    monday = make_bar(ago(1), 10, open=None, volume=30)
    tuesday = make_bar(TODAY, 20, vwap=None, volume=70)
    weekly_df = history.period_bars(bars(spark, [monday, tuesday])).filter(
        "grain = 'week'"
    )
    assert values(weekly_df.drop("stock_id", "grain")) == [
        (date(2026, 6, 29), None, 20, 10, 20, 10.0, 100, 2)
    ]


def test_gaps_count_only_days_when_other_stocks_traded(spark):
    rows = [
        *(make_bar(ago(n), stock_id=2) for n in (12, 8, 5, 0)),
        *(make_bar(ago(n)) for n in (10, 3, 1)),
    ]
    assert values(
        history.find_series_gaps(bars(spark, rows)).filter("stock_id = 1")
    ) == [(1, ago(8), ago(5), 2)]
