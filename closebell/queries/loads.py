"""Queries that ingest bars into an isolated warehouse and return the stored results."""

import logging
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from closebell.operators.validation import validate
from closebell.plans import ingest, workflows
from closebell.plans.runs import Run
from closebell.queries.common import (
    TODAY,
    create_empty_warehouse,
    read_inserted_bars,
    create_working_copy,
)
from closebell.queries.feed import FILE_RECORDS_CTE
from closebell.queries.sql_parts import (
    BARS_CTE,
    FEED_CTE,
    LAST_30_DAYS,
    STORED_VALUES,
    IN_WATCHLIST,
    health_checks,
    select_insertable_rows,
    percent_change,
)
from closebell.schemas import INT, LONG, STRING, make_schema
from closebell.settings import BACKFILL_DAYS
from closebell.sources.feed import to_raw_bars
from closebell.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

_COUNTER_COLUMNS = ("rows_fetched", "rows_inserted", "rows_rejected")


def get_ingest_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[ingest.FeedReader, DataFrame]:
    """Return the feed reader and the watchlist for an ingest run."""
    tables = Tables(spark, data_dir)
    return partial(tables.read, "price_feed"), tables.read("watchlist")


def build_ingest_ctes(start_date: str) -> str:
    """Build CTEs for an ingest from ``start_date``: fetched rows, inserted bars, post-load bars and run counters."""
    fetch_filter = f"{IN_WATCHLIST} AND trade_date BETWEEN DATE '{start_date}' AND DATE '2026-06-30'"
    return f"""{FEED_CTE}, {BARS_CTE}, fetched AS (SELECT * FROM feed WHERE {fetch_filter}),
added AS {select_insertable_rows(f"(SELECT * FROM feed_bars WHERE {fetch_filter})")},
loaded AS (
    SELECT ticker, trade_date, high, low, close FROM bars
    UNION ALL SELECT ticker, trade_date, high, low, close FROM added
), run AS (
    SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM ingest_runs) AS run_id,
           if(count(error_type) > 0, 'PARTIAL', 'SUCCESS') AS status,
           (SELECT count(DISTINCT symbol) FROM watchlist) AS tickers_fetched, count(*) AS rows_fetched,
           (SELECT count(*) FROM added) AS rows_inserted, count(error_type) AS rows_rejected
    FROM fetched
)"""


def read_audit_row(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read the given run's audit row from ``ingest_runs``."""
    return warehouse.read("ingest_runs").filter(col("run_id") == run.run_id)


def daily_ingest(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily ingest over its seven-day lookback window and return the stored audit row."""
    warehouse = create_working_copy(spark, data_dir)
    run = ingest.ingest_feed(warehouse, *get_ingest_inputs(spark, data_dir), today)
    return read_audit_row(warehouse, run).select(
        "run_id", "status", "tickers_fetched", *_COUNTER_COLUMNS, "duration_seconds"
    )


DAILY_INGEST_COUNTERS_SQL = f"WITH {build_ingest_ctes('2026-06-23')} SELECT * FROM run"


def history_backfill(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill the last 90 days for the whole watchlist and return the inserted bars."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.backfill(warehouse, *get_ingest_inputs(spark, data_dir), today)
    return read_inserted_bars(warehouse, "stock_id", "date_id")


HISTORY_BACKFILL_SQL = f"WITH {build_ingest_ctes('2026-04-01')} SELECT * FROM added"


def initial_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build a new warehouse from only the watchlist and the feed, and return all loaded bars."""
    warehouse = create_empty_warehouse(spark)
    workflows.build_warehouse(warehouse, *get_ingest_inputs(spark, data_dir), today)
    return read_inserted_bars(warehouse)


INITIAL_LOAD_SQL = f"""
WITH {FEED_CTE}
SELECT ticker, trade_date, {STORED_VALUES} FROM feed_bars
WHERE trade_date BETWEEN DATE '2020-01-01' AND DATE '2026-06-30'
  AND ticker IN (SELECT symbol FROM watchlist WHERE company_name IS NOT NULL AND exchange IS NOT NULL)
"""


def file_ingest(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Ingest the feed files, skipping malformed files and lines, and return the inserted bars."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.ingest_files(
        warehouse, Tables(spark, data_dir).read("feed_files"), today
    ).raise_if_failed()
    return read_inserted_bars(warehouse)


FILE_INGEST_SQL = f"""
WITH {FILE_RECORDS_CTE}, delivered AS (
    SELECT * FROM records
    WHERE good AND series = 'EQ' AND close > 0 AND (high < low) IS NOT TRUE
      AND (abs(close / nullif(prev_close, 0) - 1) > 0.5) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id, line_number) = 1
)
SELECT * EXCLUDE (stock_id, date_id) FROM {select_insertable_rows("delivered")}
"""


def ingest_restart(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Simulate failure recovery: interrupt a backfill between logging rejects and inserting bars, then rerun it twice.

    Returns each attempt's audit counters and the resulting row counts of the fact table and the error log.
    """

    def inject_failure(run: Run) -> None:
        raise InterruptedError(
            f"run {run.run_id} was stopped before inserting, as a drill"
        )

    location = create_working_copy(spark, data_dir).location
    attempts = []
    for attempt, before_insert in enumerate([inject_failure, None, None], start=1):
        warehouse = Warehouse(spark, location)
        inputs = get_ingest_inputs(spark, data_dir)
        run = ingest.ingest_feed(
            warehouse, *inputs, today, BACKFILL_DAYS, before_insert=before_insert
        )
        row_counts = _count_rows(warehouse, "fact_prices").alias(
            "fact_rows"
        ), _count_rows(warehouse, "error_log").alias("error_rows")
        attempts.append(
            read_audit_row(warehouse, run).select(
                lit(attempt).alias("attempt"), "status", *_COUNTER_COLUMNS, *row_counts
            )
        )
    return reduce(DataFrame.unionByName, attempts)


INGEST_RESTART_SQL = f"""
WITH {build_ingest_ctes("2026-04-01")}
SELECT attempt, if(attempt = 1, 'FAILED', run.status) AS status, rows_fetched,
       if(attempt = 2, run.rows_inserted, 0) AS rows_inserted, rows_rejected,
       (SELECT count(*) FROM fact_prices) + if(attempt = 1, 0, run.rows_inserted) AS fact_rows,
       (SELECT count(*) FROM error_log) + attempt * rows_rejected AS error_rows
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM run) run
"""


def ingest_gate_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the daily ingest, enforce the quality gate and return the refreshed snapshot's top five performers."""
    return workflows.ingest_then_report(
        create_working_copy(spark, data_dir), *get_ingest_inputs(spark, data_dir), today
    )


INGEST_GATE_REPORT_SQL = f"""
WITH {build_ingest_ctes("2026-06-23")}, changes AS (
    SELECT ticker, {percent_change("arg_min(close, trade_date)", "arg_max(close, trade_date)")} AS return_30d_pct
    FROM loaded WHERE {LAST_30_DAYS} GROUP BY ticker
)
SELECT (row_number() OVER (ORDER BY return_30d_pct DESC NULLS LAST, ticker))::INT AS position, ticker, return_30d_pct
FROM dim_stock LEFT JOIN changes USING (ticker) QUALIFY position <= 5
"""


def ingest_and_monitor(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the scheduled daily ingest and return the six post-load health check results, including failures."""
    warehouse = create_working_copy(spark, data_dir)
    run, report = workflows.ingest_then_check(
        warehouse, *get_ingest_inputs(spark, data_dir), today
    )
    rows = [
        (c.position, c.name, c.status, c.measured, run.status)
        for c in (report.checks if report else [])
    ]
    schema = make_schema(
        position=INT, name=STRING, status=STRING, measured=LONG, run_status=STRING
    )
    return spark.createDataFrame(rows, schema)


INGEST_AND_MONITOR_SQL = f"""
WITH {build_ingest_ctes("2026-06-23")}
SELECT position, name, status, measured, (SELECT status FROM run) AS run_status
FROM {health_checks("loaded", "(SELECT count(*) FROM error_log) + (SELECT rows_rejected FROM run)")}
"""


def scheduled_ingest_week(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run a week of weekday ingests into an empty fact table and return each run's counters.

    The lookback windows overlap, but inserts are idempotent, so each bar is stored once.
    """
    warehouse = create_working_copy(spark, data_dir)
    for table_name in ("fact_prices", "error_log", "ingest_runs"):
        warehouse.table(table_name).truncate()
    inputs = get_ingest_inputs(spark, data_dir)
    daily_results = []
    for day, run in workflows.backfill_daily_loads(
        warehouse, *inputs, today - timedelta(days=6), today
    ):
        fact_rows = _count_rows(warehouse, "fact_prices").alias("fact_rows")
        daily_results.append(
            read_audit_row(warehouse, run).select(
                lit(day).alias("run_date"), "status", *_COUNTER_COLUMNS, fact_rows
            )
        )
    return reduce(DataFrame.unionByName, daily_results)


SCHEDULED_INGEST_WEEK_SQL = f"""
WITH {FEED_CTE}, days AS (
    SELECT unnest(['2026-06-24', '2026-06-25', '2026-06-26', '2026-06-29', '2026-06-30'])::DATE AS run_date
), fetched AS (
    SELECT * FROM days JOIN feed ON landed_at::DATE <= run_date AND trade_date BETWEEN run_date - 7 AND run_date
    WHERE {IN_WATCHLIST}
), inserted AS (
    SELECT min(run_date) AS inserted_on
    FROM fetched JOIN dim_stock USING (ticker) JOIN dim_date ON full_date = trade_date
    WHERE error_type IS NULL GROUP BY ticker, trade_date
)
SELECT run_date, if(count(error_type) > 0, 'PARTIAL', 'SUCCESS') AS status, count(feed_id) AS rows_fetched,
       (SELECT count(*) FROM inserted WHERE inserted_on = run_date) AS rows_inserted,
       count(error_type) AS rows_rejected, (SELECT count(*) FROM inserted WHERE inserted_on <= run_date) AS fact_rows
FROM days LEFT JOIN fetched USING (run_date) GROUP BY run_date
"""


def error_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all rejected feed rows to the error log with a message and JSON payload, and return the new rows."""
    warehouse = create_working_copy(spark, data_dir)
    run_id = warehouse.table("ingest_runs").highest("run_id") + 1
    rejects = validate(to_raw_bars(Tables(spark, data_dir).read("price_feed"))).rejects
    logged_errors = ingest.log_rejects(warehouse, rejects, run_id, f"run-{run_id}")
    log.info("%d rejects appended to the error log", logged_errors.count())
    return logged_errors.drop("error_id", "logged_at")


def quarantine_replay(
    spark: SparkSession, data_dir: str, max_move: float = 1.0
) -> DataFrame:
    """Revalidate quarantined rows with a relaxed price move threshold and return the recovered bars."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.replay_quarantine(warehouse, max_move)
    return read_inserted_bars(warehouse)


QUARANTINE_REPLAY_SQL = f"""
WITH payloads AS (
    SELECT error_id, j->>'ticker' AS ticker, try_cast(j->>'Date' AS DATE) AS trade_date, (j->>'Open')::DOUBLE AS open,
           (j->>'High')::DOUBLE AS high, (j->>'Low')::DOUBLE AS low, (j->>'Close')::DOUBLE AS close,
           (j->>'prev_close')::DOUBLE AS prev_close, (j->>'vwap')::DOUBLE AS vwap, (j->>'Volume')::BIGINT AS volume
    FROM (SELECT error_id, try_cast(raw_data AS JSON) AS j FROM error_log)
), passing AS (
    SELECT * FROM payloads
    WHERE close > 0 AND (high < low) IS NOT TRUE AND (abs(close / nullif(prev_close, 0) - 1) > 1.0) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY error_id) = 1
)
SELECT * EXCLUDE (stock_id, date_id) FROM {select_insertable_rows("passing")}
"""


def _count_rows(warehouse: Warehouse, table_name: str) -> Column:
    """Return a scalar subquery for the table's row count as of this call."""
    return warehouse.read(table_name).agg(count("*")).scalar()
