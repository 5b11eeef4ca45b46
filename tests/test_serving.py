"""Tests for the read API, request table lookups and SQL views."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from closebell import schemas
from closebell.api import MarketDataClient, UnknownTicker
from closebell.operators import lookups
from closebell.plans import maintenance, views
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    ago,
    make_timestamp,
    make_bar,
    bars,
    make_df,
    make_price_series,
    stocks,
    sorted_values,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("serving")
    facts = [
        *make_price_series([100 + n % 7 / 200 for n in range(120)]),
        *make_price_series([10, 15], 2),
    ]
    working_copy = Warehouse.copy_of(
        spark.newSession(),
        write_tables(base_dir / "tables", fact_prices=facts),
        base_dir / "copy",
    )
    maintenance.refresh_snapshot(working_copy, TODAY)
    return working_copy


@pytest.fixture
def market(warehouse):
    return MarketDataClient(warehouse, TODAY)


def make_requests_df(spark, kind, *rows):
    defaults = {"requested_at": make_timestamp(TODAY), "kind": kind, "ticker": "aaa"}
    return make_df(
        spark,
        schemas.LOOKUP_REQUESTS,
        [{"request_id": n, **defaults, **row} for n, row in enumerate(rows)],
    )


def test_ticker_lookups_are_case_insensitive(market):
    assert values(market.quote("bbb"), "ticker", "latest_close", "return_30d_pct") == [
        ("BBB", 15, 50)
    ]
    assert values(market.history("aaa"), "trade_date") == [
        ago(days) for days in range(90, -1, -1)
    ]
    assert values(
        market.technicals("aaa", 9), "ticker", "lookback_days", "data_points"
    ) == [("AAA", 9, 10)]
    assert values(market.top_movers(1), "ticker") == ["BBB"]


def test_unknown_ticker_returns_no_rows_but_raises_in_report(market):
    assert [
        lookup("NOPE").collect()
        for lookup in (market.quote, market.history, market.technicals)
    ] == [[], [], []]
    assert (
        market.technicals("CCC").collect()
        == market.report("CCC", ago(9), TODAY).collect()
        == []
    )
    with pytest.raises(UnknownTicker):
        market.report("aaa", ago(9), TODAY)


def test_sql_views_match_read_api(warehouse, market):
    def query_report(ticker):
        return warehouse.spark.sql(
            f"SELECT * FROM fn_ticker_report('{ticker}', '2026-05-01', DATE '2026-06-30')"
        )

    for _ in range(2):
        views.publish_views(warehouse, TODAY)
    expected_df = market.report("AAA", ago(60), TODAY)
    assert (query_report("AAA").dtypes, query_report("AAA").collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )
    assert query_report("CCC").collect() == []
    for action in (query_report("aaa").collect, query_report("aaa").count):
        with pytest.raises(PySparkException, match="unknown ticker"):
            action()
    assert (
        warehouse.spark.table("vw_sector_weekly_performance").collect()
        == market.sector_performance().collect()
    )


def test_history_moving_averages_use_only_the_requested_date_range(no_broadcast):
    requests_df = make_requests_df(
        no_broadcast,
        "history",
        {"from_date": ago(1)},
        {"to_date": ago(1)},
        {"from_date": TODAY, "to_date": ago(2)},
        {"ticker": " AAA"},
        {"ticker": None},
        {"kind": "HISTORY"},
    )
    result_df = lookups.lookup_price_histories(
        requests_df,
        bars(no_broadcast, make_price_series([10, 20, 30])),
        stocks(no_broadcast),
    )
    assert sorted_values(result_df, "request_id", "ma_7d") == [
        (0, 20),
        (0, 25),
        (1, 10),
        (1, 15),
    ]


def test_technicals_lookup_handles_extreme_lookback_values(spark):
    requests_df = make_requests_df(
        spark,
        "technicals",
        *({"lookback_days": days} for days in (None, 0, 0, -1, 2**31 - 1, -(2**31))),
    )
    result_df = lookups.lookup_technicals(
        requests_df,
        bars(spark, [make_bar(ago(401)), make_bar(ago(400)), make_bar(TODAY)]),
        stocks(spark),
    )
    assert sorted_values(result_df, "request_id", "data_points") == [
        (0, 2),
        (1, 1),
        (2, 1),
        (4, 3),
    ]


def test_point_in_time_quote_uses_latest_bar_loaded_as_of_request(spark):
    loaded_bars = [
        make_bar(ago(3), 3, created_at=make_timestamp(TODAY, 2)),
        make_bar(ago(5), 5, created_at=make_timestamp(TODAY, 3)),
        make_bar(ago(2), 2, created_at=make_timestamp(TODAY, 5)),
        make_bar(ago(1), 1, created_at=make_timestamp(TODAY, 5)),
        make_bar(TODAY, 9, created_at=None),
    ]
    requests_df = make_requests_df(
        spark,
        "quote",
        *({"requested_at": make_timestamp(TODAY, hour)} for hour in (1, 2, 4, 5)),
        {"ticker": "no"},
    )
    result_df = lookups.lookup_point_in_time_quotes(
        requests_df, bars(spark, loaded_bars), stocks(spark)
    )
    assert sorted_values(result_df, "request_id", "staleness_days") == [
        (0, None),
        (1, 3),
        (2, 3),
        (3, 1),
    ]


def test_finds_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"hot": 20_000, "HOT": 5, "": 400, "edge": 300, "under": 239, None: 999}
    )
    counts.update(f"rare{n}" for n in range(60_000 - counts.total() + counts[None]))
    requests_df = make_df(
        spark,
        schemas.make_schema(ticker=schemas.STRING),
        [{"ticker": ticker} for ticker in counts.elements()],
    )
    estimated_counts = dict(values(lookups.find_frequent_tickers(requests_df)))
    assert estimated_counts == pytest.approx(
        {"HOT": 20_005, "": 400, "EDGE": 300}, abs=60
    )
