"""Monitoring queries over the warehouse, its error log and its audit trail."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import audit, deliveries, history, quality, quarantine
from closebell.operators.star import with_stock_attributes
from closebell.plans import monitoring
from closebell.queries.common import TODAY
from closebell.queries.sql_parts import BARS_CTE, TICKER_WINDOW, FEED_CTE, health_checks
from closebell.sources.feed import to_raw_bars, get_watchlist_tickers
from closebell.sources.warehouse import Tables


def quality_monitor(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the six health checks and return their details and metrics with the overall status and exit code."""
    tables = Tables(spark, data_dir)
    report = quality.build_quality_report(
        monitoring.coverage(tables), tables.read("error_log"), today, list_all=True
    )
    return quality.with_overall_status(report)


CHECK_VERDICTS_SQL = f"""
WITH {BARS_CTE}
SELECT position, name, status, measured,
       ['PASS', 'WARN', 'FAIL'][max(list_position(['PASS', 'WARN', 'FAIL'], status)) OVER ()] AS worst_status,
       (bool_or(status = 'FAIL') OVER ())::INT AS exit_code
FROM {health_checks("bars", "(SELECT count(*) FROM error_log)")}
"""


def missing_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active stocks with no stored bars, along with the feed data available to backfill each one."""
    tables = Tables(spark, data_dir)
    missing = quality.find_missing_stocks(tables.facts(), tables.stocks())
    watchlist_tickers = get_watchlist_tickers(tables.read("watchlist"))
    return deliveries.assess_backfill_candidates(
        missing,
        to_raw_bars(tables.read("price_feed")),
        watchlist_tickers,
        tables.calendar(),
    )


MISSING_STOCKS_SQL = f"""
WITH {FEED_CTE}
SELECT ticker, company_name, sector, EXISTS (FROM watchlist WHERE symbol = ticker) AS on_watchlist,
       count(feed_id) AS feed_rows, count(error_type) AS rejected_rows, count(DISTINCT full_date) AS loadable_bars,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM dim_stock LEFT JOIN feed USING (ticker) LEFT JOIN dim_date ON full_date = if(error_type IS NULL, trade_date, NULL)
WHERE is_active AND stock_id NOT IN (SELECT stock_id FROM fact_prices) GROUP BY ticker, company_name, sector
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether downstream jobs can start, based on the latest run and the fact table row count."""
    tables = Tables(spark, data_dir)
    return quality.evaluate_quality_gate(tables.read("ingest_runs"), tables.facts())


QUALITY_GATE_SQL = """
SELECT run_id, status, rows_inserted, fact_rows, reason IS NULL AS passed, reason
FROM (
    SELECT *, CASE WHEN run_id IS NULL THEN 'no_run' WHEN status = 'FAILED' THEN 'run_failed'
                   WHEN fact_rows = 0 THEN 'no_facts' END AS reason
    FROM (SELECT count(*) AS fact_rows FROM fact_prices)
    LEFT JOIN (SELECT * FROM ingest_runs ORDER BY run_id DESC LIMIT 1) ON true
)
"""


def stock_health(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run health checks per active stock to catch stale stocks that a table-level freshness check would miss."""
    tables = Tables(spark, data_dir)
    return quality.check_stock_health(
        tables.bars(), tables.stocks(), tables.read("error_log"), today
    )


STOCK_HEALTH_SQL = f"""
WITH {BARS_CTE}
SELECT *, CASE WHEN bars = 0 OR staleness_days > 5 OR bad_rows > 0 THEN 'FAIL'
               WHEN error_rows > 100 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
    SELECT d.ticker, count(price_id) AS bars, max(trade_date) AS latest_date,
           (DATE '2026-06-30' - max(trade_date))::INT AS staleness_days,
           count(*) FILTER (close <= 0 OR high < low) AS bad_rows,
           (SELECT count(*) FROM error_log e WHERE e.ticker = d.ticker) AS error_rows
    FROM dim_stock d LEFT JOIN bars USING (stock_id) WHERE d.is_active GROUP BY d.ticker
)
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's ranges of missing trading days, for planning backfills."""
    tables = Tables(spark, data_dir)
    return with_stock_attributes(
        history.find_series_gaps(tables.bars()), tables.stocks(), "ticker"
    )


SERIES_GAPS_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM (SELECT ticker, trade_date, lag(trade_date) OVER ({TICKER_WINDOW}) AS earlier FROM bars)
JOIN (SELECT DISTINCT trade_date AS day FROM bars) ON day > earlier AND day < trade_date
GROUP BY ticker, trade_date
"""


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged rejects per ticker and trade date, flagging whether a valid bar was eventually stored."""
    tables = Tables(spark, data_dir)
    return quarantine.summarize_reject_recovery(
        tables.read("error_log"), tables.bars(), tables.stocks()
    )


REJECT_RECOVERY_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, count(*) AS times_logged, count(DISTINCT run_id) AS runs,
       first(error_type ORDER BY error_id) AS first_error_type, min(logged_at) AS first_logged_at,
       max(logged_at) AS last_logged_at, close IS NOT NULL AS recovered, close AS stored_close
FROM error_log LEFT JOIN bars USING (ticker, trade_date)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY ticker, trade_date, close
"""


def run_error_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs whose reject count does not match the error log, and orphaned errors with no matching run."""
    tables = Tables(spark, data_dir)
    return audit.reconcile_errors(tables.read("ingest_runs"), tables.read("error_log"))


RUN_ERROR_RECONCILIATION_SQL = """
SELECT run_id, if(rows_rejected IS NULL, 'uncounted', 'mismatch') AS finding, status, rows_rejected,
       count(error_id) AS logged_errors
FROM ingest_runs LEFT JOIN error_log USING (run_id)
GROUP BY run_id, status, rows_rejected HAVING logged_errors <> coalesce(rows_rejected, 0)
UNION ALL
SELECT run_id, if(run_id IS NULL, 'unlinked', 'unknown_run'), NULL, NULL, count(*)
FROM error_log ANTI JOIN ingest_runs USING (run_id) GROUP BY run_id
"""


def run_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ingest runs by week: status counts, throughput, reject rate and median duration."""
    return audit.summarize_weekly_health(Tables(spark, data_dir).read("ingest_runs"))


RUN_HEALTH_WEEKLY_SQL = """
SELECT date_trunc('week', run_timestamp)::DATE AS week_start, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'PARTIAL') AS partial_runs,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'RUNNING') AS still_running,
       coalesce(sum(r.rows_fetched), 0)::BIGINT AS rows_fetched,
       coalesce(sum(r.rows_inserted), 0)::BIGINT AS rows_inserted,
       coalesce(sum(r.rows_rejected), 0)::BIGINT AS rows_rejected,
       100 * coalesce(sum(r.rows_rejected), 0) / nullif(sum(r.rows_fetched), 0) AS reject_pct,
       median(if(isnan(duration_seconds), NULL, duration_seconds)) AS median_seconds
FROM ingest_runs r GROUP BY week_start
"""
