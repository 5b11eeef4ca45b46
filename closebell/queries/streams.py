"""Queries that replay a full table through a streaming job and return the job's output.

The table is written as files in several batches. The job stops after each batch and resumes from its checkpoint.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.star import with_stock_attributes
from closebell.operators.volume import compute_baselines
from closebell.queries.common import (
    TODAY,
    read_inserted_bars,
    create_standalone_table,
    create_working_copy,
)
from closebell.queries.sql_parts import (
    BARS_CTE,
    BASELINES_CTE,
    FEED_CTE,
    INDICATOR_COLUMNS,
    SNAPSHOT_CTE,
    Z_SCORE,
    indicators,
    select_insertable_rows,
    is_spike,
)
from closebell.schemas import STOCK_SNAPSHOT
from closebell.settings import MONTH_DAYS
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Tables
from closebell.streaming import analytics, feed, runs
from closebell.streaming.replay import StreamReplay, run_replayed


def stream_ingest(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Ingest the feed in micro-batches, running quality checks after each, and return the inserted bars."""
    warehouse = create_working_copy(spark, data_dir)
    feed_replay = _create_replay(spark, data_dir, "price_feed", "feed_id")
    run_replayed(
        feed.build_ingest_job(feed_replay.stream, warehouse, lambda: today), feed_replay
    )
    return read_inserted_bars(warehouse)


STREAM_INGEST_SQL = f"""
WITH {FEED_CTE}, storable AS (
    SELECT * FROM valid WHERE greatest(abs(open), abs(high), abs(low), abs(close), abs(vwap)) < 99999999.99995
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY feed_id) = 1
)
SELECT * EXCLUDE (stock_id, date_id) FROM {select_insertable_rows("storable")}
"""


def stream_late_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bars that arrive within seven days of their trade date. Older bars are dropped and need a backfill."""
    on_time_table = create_standalone_table(spark, feed.ON_TIME_BARS_SCHEMA)
    feed_replay = _create_replay(spark, data_dir, "price_feed", "landed_at")
    run_replayed(feed.build_dedup_job(feed_replay.stream, on_time_table), feed_replay)
    return on_time_table.read()


STREAM_LATE_DEDUP_SQL = f"""
WITH {FEED_CTE}
SELECT ticker, trade_date, feed_id, open, high, low, close, prev_close, vwap, volume
FROM valid WHERE landed_at::DATE - trade_date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY landed_at, feed_id) = 1
"""


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows and rejects per validation rule over seven-day sliding windows of arrival time."""
    counts_table = create_standalone_table(spark, feed.REJECT_COUNTS_SCHEMA)
    feed_replay = _create_replay(spark, data_dir, "price_feed", "landed_at")
    run_replayed(
        feed.build_reject_counts_job(feed_replay.stream, counts_table), feed_replay
    )
    return counts_table.read()


STREAM_REJECT_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, count(*) AS total_rows, count(*) FILTER (error_type = 'NULL_CLOSE') AS null_close,
       count(*) FILTER (error_type = 'INVALID_PRICE') AS invalid_price,
       count(*) FILTER (error_type = 'OHLC_INVALID') AS ohlc_invalid,
       count(*) FILTER (error_type = 'PRICE_ANOMALY') AS price_anomaly,
       if(count(error_type) > 100, 'WARN', 'PASS') AS status
FROM (SELECT error_type, landed_at::DATE - unnest(range(7))::INT AS window_start FROM feed) GROUP BY window_start
"""


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Emit one alert per incoming bar whose volume is over two standard deviations above the warehouse's 30-day baseline."""
    tables = Tables(spark, data_dir)
    alerts_table = create_standalone_table(spark, feed.VOLUME_ALERTS_SCHEMA)
    baselines_df = with_stock_attributes(
        compute_baselines(tables.recent_bars(today, MONTH_DAYS)),
        tables.stocks(),
        "ticker",
    )
    feed_replay = _create_replay(spark, data_dir, "price_feed", "feed_id")
    run_replayed(
        feed.build_volume_alerts_job(
            feed_replay.stream,
            materialize(baselines_df, "baselines"),
            alerts_table,
            today,
        ),
        feed_replay,
    )
    return alerts_table.read()


STREAM_VOLUME_ALERTS_SQL = f"""
WITH {FEED_CTE}, {BARS_CTE}, {BASELINES_CTE}
SELECT ticker, trade_date, feed_id, volume, {Z_SCORE} AS z_score
FROM valid JOIN baselines USING (ticker) WHERE trade_date <= DATE '2026-06-30' AND {is_spike("volume")}
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY feed_id) = 1
"""


def stream_snapshot(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Update the per-stock snapshot incrementally as bars arrive, instead of rebuilding it after each load."""
    snapshot_table = create_standalone_table(spark, STOCK_SNAPSHOT)
    facts_replay = _create_replay(spark, data_dir, "fact_prices", "price_id")
    run_replayed(
        analytics.build_snapshot_job(
            facts_replay.stream, Tables(spark, data_dir), snapshot_table, today
        ),
        facts_replay,
    )
    return snapshot_table.read()


STREAM_SNAPSHOT_SQL = f"WITH {BARS_CTE}, {SNAPSHOT_CTE} SELECT * FROM snapshot WHERE latest_date IS NOT NULL"


def stream_sector_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly sector performance incrementally as bars arrive, including late-arriving bars."""
    weekly_table = create_standalone_table(spark, analytics.SECTOR_WEEKLY_SCHEMA)
    facts_replay = _create_replay(spark, data_dir, "fact_prices", "price_id")
    run_replayed(
        analytics.build_sector_weekly_job(
            facts_replay.stream, Tables(spark, data_dir), weekly_table
        ),
        facts_replay,
    )
    return weekly_table.read()


def stream_technicals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stock's indicators as bars arrive, correcting them when a bar arrives out of order."""
    closes_table = create_standalone_table(spark, analytics.CLOSES_SCHEMA)
    indicators_table = create_standalone_table(spark, analytics.INDICATORS_SCHEMA)
    facts_replay = _create_replay(spark, data_dir, "fact_prices", "price_id")
    run_replayed(
        analytics.build_indicators_job(
            facts_replay.stream, Tables(spark, data_dir), closes_table, indicators_table
        ),
        facts_replay,
    )
    return indicators_table.read()


STREAM_TECHNICALS_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date AS as_of, data_points, {INDICATOR_COLUMNS} FROM {indicators("bars", "ticker")} WHERE is_last
"""


def stream_run_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the streams of open runs and completion reports, flagging runs with no report within an hour as overdue."""
    events_table = create_standalone_table(spark, runs.RUN_EVENTS_SCHEMA)
    runs_replay = _create_replay(spark, data_dir, "ingest_runs", "run_timestamp")
    reports_replay = _create_replay(spark, data_dir, "run_reports", "reported_at")
    run_replayed(
        runs.build_run_monitor_job(
            runs_replay.stream, reports_replay.stream, events_table
        ),
        runs_replay,
        reports_replay,
    )
    return runs.get_run_outcomes(events_table.read())


STREAM_RUN_WATCH_SQL = """
SELECT r.run_id, run_timestamp, report_id, reported_at, p.status AS reported_status, report_id IS NULL AS overdue
FROM ingest_runs r
LEFT JOIN run_reports p ON p.run_id = r.run_id AND reported_at BETWEEN run_timestamp AND run_timestamp + INTERVAL 1 HOUR
WHERE r.status = 'RUNNING' QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY reported_at, report_id) = 1
"""


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, order: str
) -> StreamReplay:
    return StreamReplay(Tables(spark, data_dir).read(table), order)
