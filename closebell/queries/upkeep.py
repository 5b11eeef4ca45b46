"""Queries that run setup and maintenance jobs on an isolated warehouse and return the stored results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from closebell.operators.dimensions import with_merge_outcome
from closebell.plans import maintenance, setup
from closebell.plans.runs import merge_run_reports
from closebell.queries.common import (
    NOW,
    TODAY,
    create_empty_warehouse,
    create_working_copy,
)
from closebell.queries.sql_parts import BARS_CTE, TICKER_WINDOW, FEED_CTE, SNAPSHOT_CTE
from closebell.schemas import ADJUSTED_PRICES_TABLE, CORE_TABLES, SNAPSHOT_TABLE
from closebell.sources.warehouse import Tables

_WATCHLIST_ENTRIES_CTE = """entries AS (
    SELECT symbol AS ticker, company_name, sector, exchange FROM watchlist
    WHERE symbol IS NOT NULL AND company_name IS NOT NULL AND exchange IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY entry_id DESC) = 1
)"""

_NEW_DAYS_CTE = """new_days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS full_date
    EXCEPT SELECT full_date FROM dim_date
)"""


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run setup on an empty warehouse and on a copy of the existing one, and return each table's row count in both."""
    watchlist_df = Tables(spark, data_dir).read("watchlist")
    row_counts = []
    for warehouse, count_col in (
        (create_empty_warehouse(spark), "fresh_rows"),
        (create_working_copy(spark, data_dir), "existing_rows"),
    ):
        setup.set_up_warehouse(warehouse, watchlist_df, today)
        row_counts.append(
            setup.count_table_rows(warehouse, (*CORE_TABLES, SNAPSHOT_TABLE)).toDF(
                "table_name", count_col
            )
        )
    fresh_counts_df, existing_counts_df = row_counts
    return fresh_counts_df.join(existing_counts_df, "table_name")


WAREHOUSE_BOOTSTRAP_SQL = f"""
WITH {_WATCHLIST_ENTRIES_CTE}, {_NEW_DAYS_CTE}
SELECT unnest(['dim_stock', 'mv_stock_snapshot']) AS table_name, (SELECT count(*) FROM entries) AS fresh_rows,
       (SELECT count(*) FROM (SELECT ticker FROM entries UNION SELECT ticker FROM dim_stock)) AS existing_rows
UNION ALL SELECT 'dim_date', 2557, count(*) + (SELECT count(*) FROM new_days) FROM dim_date
UNION ALL SELECT 'fact_prices', 0, count(*) FROM fact_prices
UNION ALL SELECT 'error_log', 0, count(*) FROM error_log
UNION ALL SELECT 'ingest_runs', 0, count(*) FROM ingest_runs
"""


def stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the watchlist into the stock dimension, and return every stock with its merge outcome."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir)
    setup.merge_watchlist(warehouse, tables.read("watchlist"))
    return with_merge_outcome(
        warehouse.stocks(), tables.stocks(), tables.read("watchlist")
    )


MERGED_STOCKS_SQL = f"""
WITH {_WATCHLIST_ENTRIES_CTE}
SELECT ticker, coalesce(e.company_name, d.company_name) AS company_name,
       if(e.exchange IS NULL, d.sector, e.sector) AS sector, coalesce(e.exchange, d.exchange) AS exchange,
       if(stock_id IS NULL, true, is_active) AS is_active,
       CASE WHEN stock_id IS NULL THEN 'inserted' WHEN e.exchange IS NULL THEN 'unlisted'
            WHEN (e.company_name, e.sector, e.exchange) IS DISTINCT FROM (d.company_name, d.sector, d.exchange)
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM dim_stock d FULL JOIN entries e USING (ticker)
"""


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover 2020 through 2026, and return the inserted dates."""
    new_dates_df = setup.extend_calendar(create_working_copy(spark, data_dir))
    return new_dates_df.select("full_date", *new_dates_df.drop("full_date").columns)


ADDED_DAYS_SQL = f"""
WITH {_NEW_DAYS_CTE}
SELECT full_date, dayname(full_date) AS day_of_week, week(full_date)::INT AS week_number,
       month(full_date)::INT AS month, quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       isodow(full_date) > 5 AS is_weekend, false AS is_holiday
FROM new_days
"""


def market_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekdays with no bars as holidays, and return the date dimension with each day's bar count."""
    warehouse = create_working_copy(spark, data_dir)
    bar_counts_df = maintenance.mark_holidays(warehouse)
    calendar_df = (
        warehouse.calendar()
        .join(broadcast(bar_counts_df), "date_id", "left")
        .fillna({"bars": 0})
    )
    return calendar_df.select("full_date", "date_id", "is_holiday", "bars")


MARKET_HOLIDAYS_SQL = """
WITH days AS (
    SELECT full_date, date_id, is_holiday AS flag, count(price_id) AS bars
    FROM dim_date LEFT JOIN fact_prices USING (date_id) GROUP BY ALL
)
SELECT full_date, date_id,
       if(full_date BETWEEN min(full_date) FILTER (bars > 0) OVER () AND max(full_date) FILTER (bars > 0) OVER (),
          bars = 0 AND isodow(full_date) <= 5, flag) AS is_holiday,
       bars
FROM days
"""


def snapshot_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Refresh and return the per-stock snapshot table that serves quotes."""
    warehouse = create_working_copy(spark, data_dir)
    maintenance.refresh_snapshot(warehouse, today)
    return warehouse.read(SNAPSHOT_TABLE)


SNAPSHOT_SQL = f"WITH {BARS_CTE}, {SNAPSHOT_CTE} SELECT * FROM snapshot"


def maintenance_run(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Rebuild the snapshot, purge errors older than 90 days, and return the remaining errors."""
    warehouse = create_working_copy(spark, data_dir)
    maintenance.run_maintenance(warehouse, now)
    return warehouse.read("error_log")


MAINTENANCE_RUN_SQL = "SELECT * FROM error_log WHERE logged_at IS NULL OR logged_at >= TIMESTAMP '2026-04-01 16:00:00'"


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run completion reports into the audit table, and return it with one row per run."""
    warehouse = create_working_copy(spark, data_dir)
    merge_run_reports(warehouse, Tables(spark, data_dir).read("run_reports"))
    return warehouse.read("ingest_runs")


RUN_AUDIT_SQL = """
SELECT * FROM ingest_runs ANTI JOIN run_reports USING (run_id)
UNION ALL
SELECT run_id, run_timestamp, r.* EXCLUDE (report_id, run_id, reported_at)
FROM ingest_runs JOIN run_reports r USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY reported_at DESC, report_id DESC) = 1
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) FROM ingest_runs) + row_number() OVER (ORDER BY report_id),
       * EXCLUDE (report_id, run_id)
FROM (SELECT DISTINCT * FROM run_reports WHERE run_id IS NULL)
"""


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history adjusted for splits confirmed by the feed, flagging unconfirmed price jumps."""
    warehouse = create_working_copy(spark, data_dir)
    maintenance.adjust_for_splits(warehouse, Tables(spark, data_dir).read("price_feed"))
    return warehouse.read(ADJUSTED_PRICES_TABLE)


SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {BARS_CTE}, {FEED_CTE}, restated AS (
    SELECT ticker, trade_date, arg_min(prev_close, feed_id) AS stated FROM feed
    WHERE prev_close > 0 AND isfinite(prev_close) GROUP BY ALL
), moves AS (
    SELECT *, close::DOUBLE / lag(close::DOUBLE) OVER w AS jump, stated / lag(close::DOUBLE) OVER w AS ratio,
           session - lag(session) OVER w = 1 AS is_next
    FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS session FROM bars WHERE close > 0)
    LEFT JOIN restated USING (ticker, trade_date) WINDOW w AS ({TICKER_WINDOW})
), events AS (
    SELECT *, CASE WHEN is_next AND (jump < 0.8 AND ratio < 0.8 OR jump > 1.2 AND ratio > 1.2) THEN 'split'
                   WHEN jump < 0.8 OR jump > 1.2 THEN 'unexplained' END AS event
    FROM moves
)
SELECT ticker, trade_date, event,
       coalesce(product(if(event = 'split', ratio, 1)) OVER later, 1) AS factor,
       open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close,
       vwap * factor AS adj_vwap, volume / factor AS adj_volume
FROM events WINDOW later AS ({TICKER_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""
