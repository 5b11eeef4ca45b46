"""Tests for streaming jobs across stops, restarts and replayed micro-batches."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from closebell import schemas
from closebell.operators import indicators, sectors, snapshot, volume
from closebell.operators.star import with_stock_attributes
from closebell.plans import ingest
from closebell.sources.stored_table import StoredTable
from closebell.sources.warehouse import Tables, Warehouse
from closebell.streaming import analytics, feed, runs
from closebell.streaming.job import StreamJob, read_landing_stream
from closebell.streaming.replay import StreamReplay, run_replayed
from tests.builders import (
    TODAY,
    ago,
    make_timestamp,
    make_bar,
    bars,
    delivery,
    make_df,
    stocks,
    make_volume_series,
    sorted_values,
    write,
    write_tables,
)


class StreamHarness:
    """Test harness that keeps landing directories, output tables and a checkpoint under one directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def stream(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return read_landing_stream(
            self.spark, str(self.folder / table), schemas.TABLE_SCHEMAS[table]
        )

    def land(self, table, *rows):
        self.files += 1
        write(
            self.folder / table / f"{self.files}.parquet",
            schemas.TABLE_SCHEMAS[table],
            rows,
        )

    def table(self, schema, name="output"):
        return StoredTable(self.spark, self.folder / name, schema)

    def run(self, job):
        query = job.start(str(self.folder / "checkpoint"), state_partitions=2)
        query.awaitTermination()
        return query

    def run_with_replay(self, job):
        """Fail the job after the micro-batch is written but before Spark commits it, then restart to replay it."""

        def write_then_fail(batch_df, label):
            job.store(batch_df, label)
            raise RuntimeError("crash")

        with pytest.raises(StreamingQueryException, match="crash"):
            self.run(replace(job, store=write_then_fail))
        self.run(job)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ingest_recovers_failed_batch_and_is_idempotent_on_replay(rig, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is away")

    warehouse = Warehouse.copy_of(
        rig.spark, write_tables(rig.folder / "tables"), rig.folder / "warehouse"
    )
    alerts = []
    job = feed.build_ingest_job(
        rig.stream("price_feed"), warehouse, lambda: TODAY, alerts.append
    )
    rig.land("price_feed", delivery(1, day=ago(200)), delivery(2, close=None))
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "insert_bars", raise_storage_error)
        with pytest.raises(StreamingQueryException, match="storage is away"):
            rig.run(job)
    assert sorted_values(warehouse.read("ingest_runs"), "run_id", "status") == [
        (1, "FAILED")
    ]
    rig.run_with_replay(job)
    audit_rows = sorted_values(
        warehouse.read("ingest_runs"),
        "run_id",
        "status",
        "rows_inserted",
        "error_message",
    )
    assert audit_rows == [(1, "PARTIAL", 1, None)]
    assert (warehouse.facts().count(), warehouse.read("error_log").count()) == (1, 1)
    assert "freshness" in alerts[0]


def test_ingest_handles_price_overflow_and_year_rollover(rig):
    warehouse = Warehouse.copy_of(
        rig.spark, write_tables(rig.folder / "tables"), rig.folder / "warehouse"
    )
    year_end_date, next_year_date = run_dates = [date(2026, 12, 30), date(2027, 1, 4)]
    job = feed.build_ingest_job(
        rig.stream("price_feed"),
        warehouse,
        iter(run_dates).__next__,
        extend_calendar=True,
    )
    rig.land(
        "price_feed",
        delivery(1, day=year_end_date, vwap=1e9),
        delivery(2, day=year_end_date, high=99999999.9999),
    )
    rig.run(job)
    rig.land(
        "price_feed",
        delivery(3, day=next_year_date, open=float("-inf")),
        delivery(4, day=next_year_date),
    )
    rig.run(job)
    assert sorted_values(warehouse.bars(), "trade_date", "vwap") == [
        (year_end_date, 95),
        (next_year_date, 95),
    ]
    assert (
        sorted_values(warehouse.read("error_log"), "error_type")
        == ["PRICE_OVERFLOW"] * 2
    )


def test_deduplicates_on_time_bars_and_evicts_expired_state(rig):
    target = rig.table(feed.ON_TIME_BARS_SCHEMA)
    job = feed.build_dedup_job(rig.stream("price_feed"), target)
    first_delivery = delivery(2, day=ago(30))
    rig.land(
        "price_feed",
        first_delivery,
        delivery(1, day=ago(30), landed_at=make_timestamp(ago(30), 18)),
    )
    rig.run(job)
    future_dated = delivery(4, day=date(2062, 1, 1), landed_at=make_timestamp(TODAY))
    rig.land(
        "price_feed",
        first_delivery,
        delivery(3, day=ago(30), landed_at=make_timestamp(ago(23))),
        future_dated,
        delivery(5),
    )
    rig.run_with_replay(job)
    rig.land(
        "price_feed",
        *(
            delivery(days, day=ago(days), landed_at=make_timestamp(TODAY, 23))
            for days in (7, 8)
        ),
    )
    last_query = rig.run(job)
    assert sorted_values(target.read(), "feed_id") == [2, 5, 7]
    assert last_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_reject_counts_include_each_row_in_seven_sliding_windows(rig):
    target = rig.table(feed.REJECT_COUNTS_SCHEMA)
    job = feed.build_reject_counts_job(rig.stream("price_feed"), target, warn_rows=1)
    rig.land(
        "price_feed", delivery(1, landed_at=make_timestamp(ago(1), 23, 59), close=None)
    )
    rig.run(job)
    rig.land("price_feed", delivery(2, landed_at=make_timestamp(TODAY, 0), close=0.0))
    rig.run_with_replay(job)
    assert sorted_values(
        target.read(), "window_start", "null_close", "invalid_price", "status"
    ) == [
        (ago(7), 1, 0, "PASS"),
        *((ago(days), 1, 1, "WARN") for days in range(6, 0, -1)),
        (TODAY, 0, 1, "PASS"),
    ]


def test_volume_alert_fires_once_per_bar_on_first_qualifying_delivery(rig):
    target = rig.table(feed.VOLUME_ALERTS_SCHEMA)
    baselines_df = with_stock_attributes(
        volume.compute_baselines(bars(rig.spark, make_volume_series([10, 20, 30]))),
        stocks(rig.spark),
        "ticker",
    )
    job = feed.build_volume_alerts_job(
        rig.stream("price_feed"), baselines_df, target, TODAY
    )
    rig.land(
        "price_feed",
        delivery(1, volume=40),
        delivery(3, volume=60),
        delivery(2, volume=50),
    )
    rig.run_with_replay(job)
    rig.land(
        "price_feed",
        delivery(4),
        delivery(5, day=ago(-1)),
        delivery(6, day=ago(900), volume=2**63 - 1),
    )
    rig.run(job)
    assert sorted_values(target.read(), "feed_id", "z_score") == [
        (2, 3.0),
        (6, pytest.approx(2**63 / 10)),
    ]


def test_replay_delivers_each_row_exactly_once_in_order(spark):
    feed_df = make_df(
        spark, schemas.PRICE_FEED, [delivery(n, day=ago(n // 2)) for n in range(30)]
    )
    replay = StreamReplay(feed_df, "landed_at")
    batches = []
    run_replayed(
        StreamJob(
            replay.stream,
            lambda batch_df, _: batches.append(sorted_values(batch_df, "landed_at")),
        ),
        replay,
    )
    assert len(batches) == 3
    assert sum(batches, []) == sorted_values(feed_df, "landed_at")


EARLY_BARS = [
    make_bar(ago(1), 12, open=10),
    make_bar(TODAY, 5, stock_id=2),
    make_bar(ago(9), 8, stock_id=3),
]
LATE_BARS = [
    make_bar(ago(20), 30),
    make_bar(TODAY, 11, volume=None),
    make_bar(ago(10), 4, stock_id=3),
]


def run_with_late_bars(rig, make_job):
    """Run a job on the early bars, then on the late-arriving bars, and return a Tables over both sets."""
    tables = Tables(
        rig.spark,
        write_tables(rig.folder / "tables", fact_prices=EARLY_BARS + LATE_BARS),
    )
    job = make_job(rig.stream("fact_prices"), tables)
    rig.land("fact_prices", *EARLY_BARS)
    rig.run(job)
    rig.land("fact_prices", *LATE_BARS)
    rig.run_with_replay(job)
    return tables


def test_streaming_snapshot_matches_batch(rig):
    target = rig.table(schemas.STOCK_SNAPSHOT)
    tables = run_with_late_bars(
        rig,
        lambda facts, dimensions: analytics.build_snapshot_job(
            facts, dimensions, target, TODAY
        ),
    )
    assert sorted_values(target.read()) == sorted_values(
        snapshot.build_stock_snapshot(tables.bars(), tables.stocks(), TODAY)
    )


def test_streaming_sector_weekly_performance_matches_batch(rig):
    target = rig.table(analytics.SECTOR_WEEKLY_SCHEMA)
    tables = run_with_late_bars(
        rig,
        lambda facts, dimensions: analytics.build_sector_weekly_job(
            facts, dimensions, target
        ),
    )
    assert sorted_values(target.read()) == sorted_values(
        sectors.compute_weekly_performance(tables.bars(), tables.stocks())
    )


def test_streaming_indicators_match_batch(rig):
    closes_table = rig.table(analytics.CLOSES_SCHEMA, "closes")
    target = rig.table(analytics.INDICATORS_SCHEMA)
    tables = run_with_late_bars(
        rig,
        lambda facts, dimensions: analytics.build_indicators_job(
            facts, dimensions, closes_table, target
        ),
    )
    assert sorted_values(target.read()) == sorted_values(
        indicators.compute_market_technicals(tables.bars(), tables.stocks())
    )


@pytest.mark.parametrize(
    "order", [("run_reports", "ingest_runs"), ("ingest_runs", "run_reports")]
)
def test_runs_are_matched_to_reports_regardless_of_arrival_order(rig, order):
    def make_run(run_id, status="RUNNING"):
        return {
            "run_id": run_id,
            "run_timestamp": make_timestamp(TODAY, run_id),
            "status": status,
        }

    def make_report(report_id, run_id, **delay):
        return {
            "report_id": report_id,
            "run_id": run_id,
            "reported_at": make_timestamp(TODAY, run_id) + timedelta(**delay),
        }

    target = rig.table(runs.RUN_EVENTS_SCHEMA)
    job = runs.build_run_monitor_job(
        rig.stream("ingest_runs"), rig.stream("run_reports"), target
    )
    initial_rows = {
        "run_reports": [
            make_report(1, 1, seconds=-1),
            make_report(3, 1),
            make_report(2, 1),
            make_report(2, 1),
        ],
        "ingest_runs": [
            make_run(1),
            make_run(5),
            make_run(9),
            make_run(13, "SUCCESS"),
            make_run(17),
        ],
    }
    rig.land(order[0], *initial_rows[order[0]])
    rig.run(job)
    rig.land(order[1], *initial_rows[order[1]])
    rig.run_with_replay(job)
    rig.land(
        "run_reports",
        make_report(4, 5, hours=1),
        make_report(5, 9, hours=1, microseconds=1),
        make_report(6, 13),
    )
    rig.run(job)
    outcomes = sorted_values(
        runs.get_run_outcomes(target.read()), "run_id", "report_id", "overdue"
    )
    assert outcomes == [(1, 2, False), (5, 4, False), (9, None, True), (17, None, True)]
