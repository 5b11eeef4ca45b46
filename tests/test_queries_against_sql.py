"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import json

import pytest

from closebell.queries import (
    feed,
    health,
    learning,
    loads,
    market,
    measures,
    series,
    serving,
    stages,
    streams,
    upkeep,
)
from closebell.queries.sql_parts import FEED_CTE
from tests.comparison import assert_same_rows, connect_duckdb, running
from tests.hostile_tables import write_edge_case_tables

MODULES = (
    loads,
    streams,
    upkeep,
    feed,
    health,
    market,
    series,
    serving,
    learning,
    stages,
    measures,
)

SQL_MATCHED_BY_NAME = {
    query: getattr(module, name)
    for module in MODULES
    for name in vars(module)
    if name.endswith("_SQL")
    and callable(query := getattr(module, name.removesuffix("_SQL").lower(), None))
}

# Explicit mappings for SQL that is not named after its query or that omits generated IDs, timestamps and free text.
SQL_BY_QUERY = SQL_MATCHED_BY_NAME | {
    loads.daily_ingest: loads.DAILY_INGEST_COUNTERS_SQL,
    streams.stream_sector_weekly: market.SECTOR_WEEKLY_PERFORMANCE_SQL,
    upkeep.stock_upsert: upkeep.MERGED_STOCKS_SQL,
    upkeep.calendar_dimension: upkeep.ADDED_DAYS_SQL,
    upkeep.snapshot_refresh: upkeep.SNAPSHOT_SQL,
    measures.stock_snapshot: upkeep.SNAPSHOT_SQL,
    serving.sql_views: serving.SECTOR_OVERVIEW_SQL,
    health.quality_monitor: health.CHECK_VERDICTS_SQL,
    measures.quality_report: measures.CHECKS_WITH_MISSING_SQL,
    measures.check_completeness: f"FROM ({measures.CHECKS_WITH_MISSING_SQL}) WHERE name = 'completeness'",
    **{
        getattr(
            measures, f"check_{name}"
        ): f"SELECT status, measured FROM ({health.CHECK_VERDICTS_SQL}) WHERE {name=}"
        for name in (
            "freshness",
            "row_volume",
            "duplicates",
            "price_sanity",
            "error_rate",
        )
    },
}


@pytest.fixture(scope="module", params=["sample", "hostile"])
def results(request, spark, data_dir, tmp_path_factory):
    """Yield the tables directory and a future for each selected query's result on those tables."""
    tables_dir = (
        data_dir
        if request.param == "sample"
        else write_edge_case_tables(tmp_path_factory.mktemp("hostile"))
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with running(
        spark,
        tables_dir,
        [case["query"] for case in cases if case["results"] == request.param],
    ) as futures:
        yield tables_dir, futures


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, results):
    tables_dir, futures = results
    actual = futures[query].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, connect_duckdb(tables_dir).sql(SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "records",
    [loads.error_log_append, stages.error_records, stages.reject_payload_json],
)
def test_error_payloads_match_rejected_rows(records, spark, data_dir):
    columns = (
        "ticker, trade_date::VARCHAR, open, high, low, close, prev_close, vwap, volume"
    )
    rejected_rows = (
        connect_duckdb(data_dir)
        .sql(f"WITH {FEED_CTE} SELECT {columns} FROM feed WHERE error_type IS NOT NULL")
        .fetchall()
    )
    payloads = [
        tuple(json.loads(row.raw_data).values())
        for row in records(spark, data_dir).collect()
    ]
    assert sorted(payloads, key=repr) == sorted(rejected_rows, key=repr)
