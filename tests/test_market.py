"""Edge-case tests for sector aggregates, movers, snapshots, volume anomalies and stock screening."""

import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from closebell.operators import movers, screening, sectors, snapshot, volume
from closebell.queries import feed, market, streams, upkeep
from closebell.queries.sql_parts import BARS_CTE
from tests.builders import (
    TODAY,
    ago,
    make_bar,
    bars,
    delivery,
    make_price_series,
    make_stock,
    stocks,
    make_volume_series,
    sorted_values,
    values,
    write_tables,
)
from tests.comparison import connect_duckdb


def test_weekly_performance_groups_by_calendar_year_and_iso_week(spark):
    rows = [
        make_bar(date(2024, 1, 2), 110, open=100, volume=20),
        make_bar(date(2024, 12, 30), 5, open=0, volume=10),
        make_bar(date(2024, 3, 1), stock_id=3, open=None, volume=None),
    ]
    weekly_df = sectors.sort_weekly_performance(
        sectors.compute_weekly_performance(bars(spark, rows), stocks(spark))
    )
    assert values(weekly_df) == [
        (None, 2024, 9, None, None, 1),
        ("Metals", 2024, 1, 10.0, 30, 1),
    ]


def test_mean_return_rounds_half_away_from_zero(spark):
    rows = [
        make_bar(TODAY, 299.99, open=300),
        make_bar(TODAY, 299.98, stock_id=2, open=300),
    ]
    assert values(
        sectors.compute_weekly_performance(bars(spark, rows), stocks(spark)),
        "avg_daily_return_pct",
    ) == [-0.01]


def test_mean_return_just_below_half_rounds_down_in_all_queries(spark, tmp_path):
    prices = {"open": 100000.0001, "close": 100005.0001}
    feed_row = delivery(**prices, prev_close=None)
    tables_dir = write_tables(
        tmp_path, fact_prices=[make_bar(TODAY, **prices)], price_feed=[feed_row]
    )
    weekly_queries = (
        market.sector_weekly_performance,
        feed.feed_sector_performance,
        streams.stream_sector_weekly,
    )
    for query in (*weekly_queries, market.sector_calendar_rollup):
        assert set(values(query(spark, tables_dir), "avg_daily_return_pct")) == {0.0}


def test_mean_returns_match_exact_arithmetic_across_full_price_range(spark):
    rng, rows, expected = random.Random(5), [], {}
    extreme_cases = [
        [(1, 10**12 - 1)],
        [(10**12 - 1, 1 - 10**12)],
        [(-30_000, -30_001), (30_000, 30_002)],
    ]

    def random_price():
        return rng.choice([1, 1, -1]) * rng.randrange(1, 10 ** rng.randint(1, 12))

    for year, price_pairs in enumerate(
        [
            *extreme_cases,
            *([(random_price(), random_price()) for _ in range(5)] for _ in range(200)),
        ]
    ):
        rows += [
            make_bar(TODAY, close / 10_000, open=open_ / 10_000, year=year)
            for open_, close in price_pairs
        ]
        mean_bps = (
            statistics.mean(
                Fraction(close - open_, open_) for open_, close in price_pairs
            )
            * 10_000
        )
        expected[year] = int(mean_bps + Fraction(1 if mean_bps > 0 else -1, 2)) / 100
    weekly_df = sectors.compute_weekly_performance(bars(spark, rows), stocks(spark))
    assert dict(values(weekly_df, "year", "avg_daily_return_pct")) == expected


def test_feed_mean_return_includes_prices_too_large_to_store(spark, tmp_path):
    rows = [
        delivery(1, open=1e15, close=1.1e15, prev_close=None),
        delivery(2, "BBB", open=95.0),
    ]
    weekly_df = feed.feed_sector_performance(
        spark, write_tables(tmp_path, price_feed=rows)
    )
    assert values(weekly_df, "avg_daily_return_pct") == [5.0]


def test_movers_are_ordered_by_ticker(spark, data_dir):
    tickers = values(market.movers_30d(spark, data_dir), "ticker")
    assert len(tickers) > 50 and tickers == sorted(tickers)


def test_rollup_distinguishes_null_groups_from_totals(spark):
    null_calendar_bar = make_bar(TODAY, stock_id=3, year=None, quarter=None, month=None)
    rows = [
        null_calendar_bar,
        make_bar(ago(1), stock_id=3),
        make_bar(ago(40), stock_id=3),
    ]
    assert sorted_values(
        sectors.compute_calendar_rollup(bars(spark, rows), stocks(spark)),
        "grain",
        "year",
        "bars",
        "stocks",
    ) == [
        ("market", None, 3, 1),
        ("month", None, 1, 1),
        *[("month", 2026, 1, 1)] * 2,
        ("quarter", None, 1, 1),
        ("quarter", 2026, 2, 1),
        ("sector", None, 3, 1),
        ("year", None, 1, 1),
        ("year", 2026, 2, 1),
    ]


def test_null_return_sorts_first_in_movers_and_last_in_top_performers(spark):
    bars_df = bars(
        spark,
        [
            *make_price_series([10, 9], 1),
            *make_price_series([7], 2),
            *make_price_series([0, 5], 3),
        ],
    )
    top_movers_df = movers.top_movers(movers.compute_movers(bars_df, stocks(spark)))
    top_performers_df = snapshot.get_top_performers(
        snapshot.build_stock_snapshot(bars_df, stocks(spark), TODAY)
    )
    assert values(top_movers_df, "position", "ticker", "return_30d_pct") == [
        (1, "CCC", None),
        (2, "BBB", 0),
        (3, "AAA", -10),
    ]
    assert values(top_performers_df, "ticker") == ["BBB", "AAA", "CCC"]


def test_snapshot_includes_stocks_with_stale_or_no_bars(spark):
    rows = [
        make_bar(ago(366), 999),
        make_bar(ago(365), 50),
        make_bar(ago(30), 10, volume=2),
        make_bar(ago(9), 11, volume=3),
        make_bar(TODAY, 12, vwap=None, volume=None),
        make_bar(ago(-1), 1),
        make_bar(ago(400), 7, stock_id=2),
    ]
    snapshot_df = snapshot.build_stock_snapshot(bars(spark, rows), stocks(spark), TODAY)
    assert sorted_values(snapshot_df.drop("company_name", "sector")) == [
        ("AAA", TODAY, 12, None, None, 50, 10, 3, 20),
        ("BBB", ago(400), 7, 7, 1000, None, None, None, None),
        ("CCC", *[None] * 8),
    ]


def test_snapshot_history_matches_per_date_snapshots(spark):
    rng = random.Random(2)
    bars_df = bars(
        spark,
        [
            make_bar(ago(n), rng.randint(1, 999), volume=rng.randint(1, 99))
            for n in range(420)
        ],
    )
    dates = [ago(45), ago(15), TODAY]
    history_df = snapshot.build_snapshot_history(bars_df, stocks(spark), dates)
    snapshot_dfs = [
        snapshot.build_stock_snapshot(bars_df, stocks(spark), day).filter(
            "ticker = 'AAA'"
        )
        for day in dates
    ]
    assert values(history_df.orderBy("as_of").drop("as_of")) == [
        values(df, *history_df.columns[1:])[0] for df in snapshot_dfs
    ]


def test_month_ends_exclude_incomplete_month():
    assert snapshot.get_month_ends(date(2024, 3, 30), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def collect_volume_anomalies(spark, recent_volumes, *old_volumes):
    recent_bars = make_volume_series(recent_volumes)
    old_bars = [make_bar(ago(100 + n), volume=vol) for n, vol in enumerate(old_volumes)]
    anomalies_df = volume.find_anomalies(
        bars(spark, recent_bars + old_bars), bars(spark, recent_bars), stocks(spark)
    )
    return values(anomalies_df, "volume", "avg_vol_30d", "z_score")


def test_recent_and_historical_spikes_are_scored_against_current_baseline(spark):
    assert collect_volume_anomalies(spark, [100] * 5 + [None, 700], 1000, None) == [
        (700, 200, 2.04),
        (1000, 200, 3.27),
    ]


def test_zero_variance_gives_null_z_score_and_single_volume_gives_no_baseline(spark):
    assert collect_volume_anomalies(spark, [100, 100], 101, 100) == [(101, 100, None)]
    assert collect_volume_anomalies(spark, [100], 9999) == []


def test_volume_equal_to_threshold_is_not_an_anomaly(spark):
    mean, stddev = 10**15 + 1, 10**14 + 7
    threshold = mean + 2 * stddev
    assert collect_volume_anomalies(
        spark, [mean - stddev, mean, mean + stddev], threshold, threshold + 1
    ) == [(threshold + 1, mean, 2.0)]


def test_extreme_volume_does_not_overflow_baselines(spark):
    extreme_volume = 9 * 10**18
    bars_df = bars(spark, make_volume_series([0] * 8 + [extreme_volume]))
    stocks_df = stocks(spark)
    expected = [(extreme_volume, 10**18, 2.67)]
    assert (
        values(
            volume.find_anomalies(bars_df, bars_df, stocks_df),
            "volume",
            "avg_vol_30d",
            "z_score",
        )
        == expected
    )
    assert (
        values(
            volume.find_rolling_anomalies(bars_df, stocks_df),
            "volume",
            "avg_vol_30d",
            "z_score",
        )
        == expected
    )
    assert values(volume.compute_clipped_baselines(bars_df, stocks_df)) == [
        ("AAA", 1, 8, 1, 0, 0)
    ]
    assert values(snapshot.compute_stock_measures(bars_df, TODAY), "avg_vol_30d") == [
        10**18
    ]


def test_rolling_baseline_looks_back_30_calendar_days(spark):
    def make_series(oldest_days_ago, stock_id):
        return [
            make_bar(ago(oldest_days_ago), stock_id=stock_id, volume=100),
            *make_volume_series([100] * 4 + [700], stock_id),
        ]

    anomalies_df = volume.find_rolling_anomalies(
        bars(spark, make_series(30, 1) + make_series(31, 2)), stocks(spark)
    )
    assert values(anomalies_df) == [("AAA", TODAY, 700, 200, 2.04)]


def test_clipped_baselines_match_iterative_sigma_clipping(spark):
    def sigma_clip(volumes, passes=0):
        mean = statistics.mean(map(Fraction, volumes))
        variance = statistics.variance(map(Fraction, volumes))
        inliers = [
            vol for vol in volumes if vol <= mean or (vol - mean) ** 2 <= 4 * variance
        ]
        return (
            sigma_clip(inliers, passes + 1)
            if inliers != volumes
            else (passes, len(volumes), float(mean), float(variance) ** 0.5)
        )

    rng = random.Random(3)
    samples = [[5, 5], [0] * 9 + [50] * 2, [3**n for n in range(25)]]
    samples += [
        [int(rng.lognormvariate(5, 2)) for _ in range(rng.randint(2, 31))]
        for _ in range(40)
    ]
    rows = [
        row
        for n, volumes in enumerate([*samples, [4, None]])
        for row in make_volume_series(volumes, n)
    ]
    stocks_df = stocks(
        spark, [make_stock(n, f"T{n:02d}") for n in range(len(samples) + 1)]
    )
    clipped_df = (
        volume.compute_clipped_baselines(bars(spark, rows), stocks_df)
        .orderBy("ticker")
        .drop("ticker", "removed")
    )
    assert values(clipped_df) == [
        pytest.approx(sigma_clip(volumes)) for volumes in samples
    ]


def test_tied_returns_get_same_rank(no_broadcast):
    closes = [[10, 12], [5, 6], [10, 11], [0, 1], [10, 50]]
    rows = [
        row for n, prices in enumerate(closes) for row in make_price_series(prices, n)
    ]
    stocks_df = stocks(
        no_broadcast, [make_stock(n, f"T{n}", is_active=n < 4) for n in range(5)]
    )
    screened_df = screening.screen_stocks(
        bars(no_broadcast, rows), stocks_df, TODAY
    ).orderBy("ticker")
    assert values(screened_df, "return_rank", "selected") == [
        (1, False),
        (1, False),
        (3, False),
        (None, False),
    ]


def test_constant_price_gives_zero_beta_and_null_correlation(spark):
    rows = [
        *make_price_series([10] * 22, 1),
        *make_price_series([10, 11] * 11, 2),
        *make_price_series([1], 3),
    ]
    betas = sorted_values(
        screening.compute_betas(bars(spark, rows), stocks(spark), TODAY)
    )
    assert betas == [("AAA", 21, 0, None), pytest.approx(("BBB", 21, 2, 1))]


def test_beta_is_null_when_market_variance_is_zero(spark):
    rows = [
        *make_price_series([100, 110, 143, 100.1], 1),
        *make_price_series([100, 90, 63, 81.9], 2),
    ]
    betas_df = screening.compute_betas(
        bars(spark, rows), stocks(spark), TODAY, min_returns=3
    )
    assert sorted_values(betas_df) == [("AAA", 3, None, None), ("BBB", 3, None, None)]


def test_volume_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        WITH {BARS_CTE} SELECT (sector, date_trunc('month', trade_date)::DATE), list(volume ORDER BY volume)
        FROM bars WHERE volume IS NOT NULL GROUP BY 1
    """)
    expected = dict(groups.fetchall())
    rows = market.approx_volume_percentiles(spark, data_dir).collect()
    assert {(row.sector, row.month_start): row.bars for row in rows} == {
        k: len(v) for k, v in expected.items()
    }
    for row in rows:
        volumes = expected[row.sector, row.month_start]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in volumes
            assert bisect_left(volumes, value) <= (quantile + 0.002) * len(volumes) + 1
            assert bisect_right(volumes, value) >= (quantile - 0.002) * len(volumes) - 1


def test_volume_percentiles_are_accurate_for_group_much_larger_than_sketch(spark):
    count = 300_000
    shuffled_volume = when(col("id") < count, col("id") * 7919 % count).alias("volume")
    bars_df = spark.range(count + 50).select(
        lit(3).alias("stock_id"), lit(TODAY).alias("trade_date"), shuffled_volume
    )
    [result] = sectors.compute_volume_percentiles(bars_df, stocks(spark)).collect()
    assert result[:3] == (None, date(2026, 6, 1), count)
    assert result[3:] == pytest.approx(
        [quantile * count for quantile in (0.5, 0.9, 0.99)], abs=0.002 * count
    )


def test_price_jump_is_a_split_only_when_confirmed_by_restated_prev_close(
    spark, tmp_path
):
    prev_close_by_days_ago = {3: 50.0, 2: 10.0, 0: 20.0}
    feed_rows = [
        delivery(n, day=ago(n), prev_close=close)
        for n, close in prev_close_by_days_ago.items()
    ]
    facts = [
        make_bar(ago(4), 100),
        make_bar(ago(3), 51),
        make_bar(ago(2), 102),
        make_bar(ago(1), stock_id=2),
        make_bar(TODAY, 20),
    ]
    adjusted_df = upkeep.split_adjusted_prices(
        spark, write_tables(tmp_path, fact_prices=facts, price_feed=feed_rows)
    )
    assert values(
        adjusted_df.filter("ticker = 'AAA'").orderBy("trade_date"),
        "event",
        "adj_close",
        "adj_volume",
    ) == [
        (None, 50, 2000),
        ("split", 51, 1000),
        ("unexplained", 102, 1000),
        ("unexplained", 20, 1000),
    ]
