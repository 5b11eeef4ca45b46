"""Tests for large and skewed data: correctness of the scaling helpers and the shape of physical plans."""

import random
import re
import statistics

import pytest
from pyspark.sql.functions import (
    array,
    col,
    cos,
    desc,
    lit,
    sin,
    spark_partition_id,
    when,
)

from closebell.operators import ranking
from closebell.operators.components import find_connected_components
from closebell.operators.joins import join_skewed, prefilter_by_keys
from closebell.operators.loading import filter_new_bars
from closebell.operators.similarity import find_spanning_edges
from closebell.plans.ingest import prepare_keyed_bars
from closebell.queries import feed, health, market, series, serving, stages
from closebell.schemas import DOUBLE, LONG, make_schema
from closebell.sources.feed import to_raw_bars, get_watchlist_tickers
from closebell.sources.warehouse import Tables
from tests.builders import make_df, sorted_values, values


def skewed_rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 1 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 1).when(col("id") % 4 == 1, col("id") % 101)
    return spark.range(4000).withColumn("key", key)


def lookup(spark):
    return spark.range(120).select(
        (col("id") % 60).alias("key"), col("id").alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, how):
    skewed_df = skewed_rows(no_broadcast)
    lookup_df = lookup(no_broadcast)
    joined_df = join_skewed(
        skewed_df, lookup_df, ["key"], how, spread_by="id", rows_per_lane=100
    )
    assert sorted_values(joined_df) == sorted_values(
        skewed_df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("spread_by", ["id", "key"])
def test_hot_key_is_split_across_partitions_even_for_exact_duplicates(
    no_broadcast, spread_by
):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = skewed_rows(no_broadcast)
    lookup_df = lookup(no_broadcast)
    joined_df = join_skewed(
        skewed_df, lookup_df, ["key"], spread_by=spread_by, rows_per_lane=50
    )
    partition_counts = values(
        joined_df.filter("key = 1").groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_counts) <= sum(partition_counts) / 2


@pytest.mark.parametrize(("bound", "remaining"), [(10, 2), (10**9, 2_000_000)])
def test_prefilter_is_broadcast_only_when_size_bound_is_small(spark, bound, remaining):
    assert (
        prefilter_by_keys(
            spark.range(2_000_000), spark.range(2), bounded_by=spark.range(bound)
        ).count()
        == remaining
    )


def test_small_batch_is_deduplicated_against_large_fact_table(spark):
    facts_df = spark.range(2_000_000).selectExpr(
        "id div 100 AS stock_id", "id % 100 AS date_id"
    )
    batch_df = spark.range(98, 102).selectExpr("7L AS stock_id", "id AS date_id")
    assert sorted_values(filter_new_bars(batch_df, facts_df)) == [(7, 100), (7, 101)]


@pytest.fixture
def many_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_cumulative_weights_carry_across_range_partitions(many_ranges):
    cumulative_df = ranking.with_preceding_weight_sum(
        many_ranges.range(1000), [desc("id")], col("id")
    )
    assert sorted_values(cumulative_df) == [
        (n, sum(range(n + 1, 1000))) for n in range(1000)
    ]


def test_median_is_exact_when_group_spans_range_partitions(many_ranges):
    rng = random.Random(4)
    groups = {
        n: [rng.randint(0, 300) / 4 for _ in range(size)]
        for n, size in enumerate([1, 2, 900, 7, 401])
    }
    df = make_df(
        many_ranges,
        make_schema(g=LONG, x=DOUBLE),
        [{"g": g, "x": x} for g, xs in groups.items() for x in xs],
    )
    assert sorted_values(ranking.compute_exact_median(df, "g", "x")) == [
        (g, statistics.median(xs)) for g, xs in groups.items()
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(100, 400)),
        (999, 100),
        (7000, 7000),
    ]
    roots_df = find_connected_components(
        make_df(
            spark, make_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
        )
    )
    assert sorted_values(roots_df) == [
        *((n, 0) for n in range(1, 24)),
        *((n, 100) for n in [*range(101, 400), 999]),
    ]


def test_dense_vector_cluster_is_connected_without_emitting_all_pairs(spark):
    angle = col("id") / 10_000
    vectors_df = spark.range(3000).withColumns(
        {"group": lit(0), "vector": array(cos(angle), sin(angle))}
    )
    edges_df = find_spanning_edges(vectors_df, 0.7, block_rows=1000)
    assert edges_df.count() < 5 * 3000
    assert sorted_values(find_connected_components(edges_df)) == [
        (n, 0) for n in range(1, 3000)
    ]


def get_executed_plan(query, session, data_dir):
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return query(session, data_dir)._jdf.queryExecution().executedPlan().toString()


PER_STOCK_QUERIES = [
    series.ticker_report,
    series.technicals,
    series.indicator_history,
    series.snapshot_history,
    series.trend_changes,
    series.range_breakouts_52w,
    series.drawdown_episodes,
    series.period_bars,
    market.rolling_volume_anomalies,
    market.clipped_volume_baseline,
]


@pytest.mark.parametrize("query", PER_STOCK_QUERIES, ids=lambda query: query.__name__)
def test_per_stock_queries_shuffle_bars_once_and_avoid_python_udfs(
    no_broadcast, data_dir, query
):
    plan = get_executed_plan(query, no_broadcast, data_dir)
    assert (
        re.findall(r"- Exchange (\w+\(\w+)", plan) == ["hashpartitioning(stock_id"] * 2
    )
    assert (plan.count("fact_prices.parquet"), plan.count("BroadcastExchange")) == (
        1,
        1,
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        serving.price_history,
        serving.point_in_time_quotes,
        health.series_gaps,
        feed.delivery_quality_summary,
    ],
    ids=lambda query: query.__name__,
)
def test_range_and_total_queries_avoid_cross_joins(no_broadcast, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query, no_broadcast, data_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(no_broadcast, data_dir):
    movers_plan, scan_plan = (
        get_executed_plan(query, no_broadcast, data_dir)
        for query in (market.movers_30d, stages.watchlist_scan)
    )
    assert (
        "In(date_id" in movers_plan
        and "ReadSchema: struct<stock_id:bigint,date_id:bigint,close:decimal(12,4)>"
        in movers_plan
    )
    assert (
        "GreaterThanOrEqual(bar_ts" in scan_plan
        and "EqualTo(series,EQ)" in scan_plan
        and "remark" not in scan_plan
    )


def test_ingest_deduplicates_map_side_before_first_shuffle(no_broadcast, data_dir):
    def build_keyed_bars(spark, tables_dir):
        tables = Tables(spark, tables_dir)
        return prepare_keyed_bars(
            tables,
            to_raw_bars(tables.read("price_feed")),
            get_watchlist_tickers(tables.read("watchlist")),
        )

    plan_above_scan = get_executed_plan(
        build_keyed_bars, no_broadcast, data_dir
    ).partition("price_feed.parquet")[0]
    assert "partial_min_by" in plan_above_scan.rpartition("Exchange")[2]


def test_sector_movers_apply_window_group_limit_before_shuffle(no_broadcast, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(market.sector_movers, no_broadcast, data_dir),
    )


def test_health_report_scans_and_shuffles_fact_table_once(no_broadcast, data_dir):
    plan = get_executed_plan(health.quality_monitor, no_broadcast, data_dir)
    assert (
        plan.count("fact_prices.parquet"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 2)
