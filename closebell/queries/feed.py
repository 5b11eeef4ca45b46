"""Queries over raw feed deliveries, before they are loaded into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell.functions.dates import trailing_date_range
from closebell.operators import deliveries, sectors, star
from closebell.operators.loading import deduplicate_deliveries, filter_valid_deliveries
from closebell.operators.validation import validate, with_error_type
from closebell.plans.ingest import quarantine_skipped
from closebell.queries.common import TODAY, create_empty_warehouse
from closebell.queries.sql_parts import (
    BARS_CTE,
    TICKER_WINDOW,
    FEED_CTE,
    MEAN_INTRADAY_RETURN,
    STORED_VALUES,
    IN_WATCHLIST,
)
from closebell.schemas import BAR_KEY, RAW_BAR_COLUMNS, SKIPPED_INPUT_TABLE
from closebell.settings import MAX_JOB_DAYS
from closebell.sources import feed_files
from closebell.sources.feed import fetch_bars, to_raw_bars, get_watchlist_tickers
from closebell.sources.warehouse import Tables


def feed_scan(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = MAX_JOB_DAYS
) -> DataFrame:
    """Return the watchlist's raw bars for the last ``days`` days (ten years by default).

    Column names and trade dates are normalized, but rows are not validated.
    """
    tables = Tables(spark, data_dir)
    tickers = get_watchlist_tickers(tables.read("watchlist"))
    return fetch_bars(
        tables.read("price_feed"), tickers, *trailing_date_range(today, days)
    ).select(*RAW_BAR_COLUMNS)


FEED_SCAN_SQL = f"""
WITH {FEED_CTE}
SELECT * EXCLUDE (feed_id, landed_at, error_type) FROM feed
WHERE {IN_WATCHLIST} AND trade_date BETWEEN DATE '2016-07-02' AND DATE '2026-06-30'
"""


def feed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed file, including its parse status and counts of valid and malformed records."""
    return feed_files.build_file_report(
        feed_files.parse_lines(Tables(spark, data_dir).read("feed_files"))
    )


FILE_RECORDS_CTE = r"""files AS (
    SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines, string_split(lines[1], ',') AS header
    FROM feed_files
    WHERE list_has_all(header, ['SYMBOL', 'SERIES', 'DATE', 'OPEN', 'HIGH', 'LOW', 'CLOSE', 'VWAP', 'VOLUME'])
), cells AS (
    SELECT file_id, line_number, line, len(string_split(line, ',')) = len(header) AS complete,
           unnest(header) AS heading, nullif(unnest(string_split(line, ',')), '') AS cell
    FROM (SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files)
    WHERE line_number > 1 AND line <> ''
), parsed AS (
    SELECT *, nullif(try_cast(cell AS DOUBLE), 'NaN') AS price, CASE
        WHEN cell IS NULL THEN true
        WHEN heading = 'DATE' THEN cell LIKE '____-__-__T__:__:__%Z' AND try_cast(cell AS TIMESTAMP) IS NOT NULL
        WHEN heading = 'VOLUME' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN heading IN ('OPEN', 'HIGH', 'LOW', 'CLOSE', 'VWAP', 'PREV. CLOSE')
            THEN regexp_full_match(cell, 'NaN|[+-]?(\d+\.?\d*|\.\d+)')
        ELSE true END AS parses
    FROM cells
), records AS (
    SELECT file_id, line_number, bool_and(complete AND parses) AS good,
           max(cell) FILTER (heading = 'SYMBOL') AS ticker,
           max(cell) FILTER (heading = 'SERIES') AS series,
           (try_cast(max(cell) FILTER (heading = 'DATE') AS TIMESTAMP) + INTERVAL 330 MINUTE)::DATE AS trade_date,
           max(price) FILTER (heading = 'OPEN') AS open,
           max(price) FILTER (heading = 'HIGH') AS high,
           max(price) FILTER (heading = 'LOW') AS low,
           max(price) FILTER (heading = 'CLOSE') AS close,
           max(price) FILTER (heading = 'PREV. CLOSE') AS prev_close,
           max(price) FILTER (heading = 'VWAP') AS vwap,
           try_cast(max(cell) FILTER (heading = 'VOLUME') AS BIGINT) AS volume
    FROM parsed
    GROUP BY file_id, line_number
)"""

FEED_FILE_SCAN_SQL = f"""
WITH {FILE_RECORDS_CTE}
SELECT file_id, if(file_id IN (SELECT file_id FROM files), 'read', 'skipped') AS status,
       count(*) FILTER (good) AS good_records, count(*) FILTER (NOT good) AS bad_records,
       count(*) FILTER (equity) AS eq_records, min(trade_date) FILTER (equity) AS first_date,
       max(trade_date) FILTER (equity) AS last_date, (sum(volume) FILTER (equity))::BIGINT AS total_volume
FROM feed_files LEFT JOIN (SELECT *, good AND series = 'EQ' AS equity FROM records) USING (file_id)
GROUP BY file_id
"""


def skipped_input_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed files and lines that ingestion would skip, and return them with their skip reasons."""
    warehouse = create_empty_warehouse(spark)
    quarantine_skipped(
        warehouse, feed_files.parse_lines(Tables(spark, data_dir).read("feed_files"))
    )
    return warehouse.read(SKIPPED_INPUT_TABLE).withColumn(
        "file_id", col("file_id").cast("long")
    )


SKIPPED_INPUT_LOG_SQL = rf"""
WITH {FILE_RECORDS_CTE}
SELECT file_id, file_name, 0::BIGINT AS line_number, if(content <> '', 'missing_columns', 'empty_file') AS reason,
       regexp_split_to_array(nullif(content, ''), '\r?\n')[1] AS raw_text
FROM feed_files ANTI JOIN files USING (file_id)
UNION ALL
SELECT file_id, file_name, line_number, ['field_count', 'bad_date', 'bad_price', 'bad_volume'][
           min(CASE WHEN NOT complete THEN 1 WHEN heading = 'DATE' THEN 2 WHEN heading = 'VOLUME' THEN 4 ELSE 3 END)
       ], line
FROM parsed JOIN feed_files USING (file_id) WHERE NOT (complete AND parses)
GROUP BY file_id, file_name, line_number, line
"""


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed row with the first validation rule it fails; ``error_type`` is null for valid rows.

    Equivalent to the union of both outputs of :func:`closebell.operators.validation.validate`, in a single scan.
    """
    return with_error_type(
        to_raw_bars(Tables(spark, data_dir).read("price_feed"))
    ).drop("landed_at")


VALIDATE_SPLIT_SQL = f"WITH {FEED_CTE} SELECT * EXCLUDE (landed_at) FROM feed"


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feed rows that ingestion silently drops because their ticker or date has no dimension row."""
    tables = Tables(spark, data_dir)
    valid_bars = validate(to_raw_bars(tables.read("price_feed"))).clean
    unresolved = star.filter_unresolved(
        star.resolve_keys(valid_bars, tables.stocks(), tables.calendar())
    )
    return unresolved.select("feed_id", *BAR_KEY, "stock_id", "date_id", "reason")


UNRESOLVED_ROWS_SQL = f"""
WITH {FEED_CTE}
SELECT feed_id, ticker, trade_date, stock_id, date_id,
       CASE WHEN stock_id IS NOT NULL THEN 'date' WHEN date_id IS NOT NULL THEN 'ticker' ELSE 'both' END AS reason
FROM feed LEFT JOIN dim_stock USING (ticker) LEFT JOIN dim_date ON full_date = trade_date
WHERE error_type IS NULL AND (stock_id IS NULL OR date_id IS NULL)
"""


def feed_sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sector performance from the feed: validate, deduplicate, resolve dimension keys and aggregate."""
    tables = Tables(spark, data_dir)
    deduplicated = deduplicate_deliveries(
        filter_valid_deliveries(to_raw_bars(tables.read("price_feed")))
    )
    resolved = star.filter_resolved(
        star.resolve_keys(
            deduplicated, tables.stocks(), tables.calendar(), repeats=False
        )
    )
    bars = star.join_calendar(
        resolved.select("stock_id", "date_id", "open", "close", "volume"),
        tables.calendar(),
    )
    return sectors.compute_weekly_performance(
        bars, tables.stocks(), sectors.with_delivered_return
    )


FEED_SECTOR_PERFORMANCE_SQL = f"""
WITH {FEED_CTE}
SELECT sector, year, week_number, {MEAN_INTRADAY_RETURN} AS avg_daily_return_pct,
       sum(volume)::BIGINT AS total_volume, count(DISTINCT ticker) AS stocks_in_sector
FROM (SELECT ticker, trade_date, {STORED_VALUES} FROM feed_bars)
JOIN dim_stock USING (ticker) JOIN dim_date ON full_date = trade_date
GROUP BY sector, year, week_number
"""


def delivery_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six health checks on each day's deliveries to catch data quality issues before loading."""
    tables = Tables(spark, data_dir)
    return deliveries.summarize_daily_quality(
        to_raw_bars(tables.read("price_feed")), tables.stocks()
    )


DELIVERY_QUALITY_SUMMARY_SQL = f"""
WITH {FEED_CTE}, landed AS (
    SELECT *, landed_at::DATE AS landed_date, count(*) OVER (PARTITION BY landed_at::DATE, ticker, trade_date) AS copies
    FROM feed LEFT JOIN dim_stock USING (ticker)
), days AS (
    SELECT landed_date, (landed_date - max(trade_date) FILTER (trade_date <= landed_date))::INT AS staleness_days,
           count(*) AS total_rows,
           (SELECT count(*) FROM dim_stock WHERE is_active)
               - count(DISTINCT ticker) FILTER (is_active) AS missing_count,
           count(DISTINCT (ticker, trade_date))
               FILTER (copies > 1 AND ticker IS NOT NULL AND trade_date IS NOT NULL) AS duplicate_groups,
           count(*) FILTER (close <= 0 OR high < low) AS bad_rows, count(error_type) AS rejected_rows
    FROM landed GROUP BY landed_date
)
SELECT *, coalesce(staleness_days > 5, true)::INT + (total_rows < 100)::INT + (missing_count > 0)::INT
              + (duplicate_groups > 0)::INT + (bad_rows > 0)::INT AS failed_checks,
       CASE WHEN failed_checks > 0 THEN 'FAIL' WHEN rejected_rows > 100 THEN 'WARN' ELSE 'PASS' END AS worst_status
FROM days
"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the warehouse, returning bars that are missing on either side or whose values differ."""
    tables = Tables(spark, data_dir)
    return deliveries.reconcile_feed(
        to_raw_bars(tables.read("price_feed")), tables.bars(), tables.stocks()
    )


FEED_RECONCILIATION_SQL = f"""
WITH {FEED_CTE}, {BARS_CTE}, spans AS (SELECT ticker, min(trade_date) AS since, max(trade_date) AS until FROM valid GROUP BY 1)
SELECT ticker, trade_date,
       CASE WHEN b.close IS NULL THEN 'feed_only'
            WHEN f.close IS NULL THEN if(trade_date BETWEEN since AND until, 'stored_only', NULL)
            WHEN (f.open, f.high, f.low, f.close, f.vwap, f.volume)
                IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.vwap, b.volume) THEN 'differs' END AS outcome,
       f.close AS feed_close, b.close AS stored_close, f.volume AS feed_volume, b.volume AS stored_volume
FROM (SELECT ticker, trade_date, {STORED_VALUES} FROM feed_bars) f
FULL JOIN bars b USING (ticker, trade_date) LEFT JOIN spans USING (ticker)
WHERE outcome IS NOT NULL
"""


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars redelivered with different values. Ingestion is first-write-wins, so it ignores these revisions."""
    return deliveries.find_revisions(
        to_raw_bars(Tables(spark, data_dir).read("price_feed"))
    )


BAR_REVISIONS_SQL = f"""
WITH {FEED_CTE}
SELECT ticker, trade_date, count(DISTINCT feed_id) AS deliveries,
       count(DISTINCT (open, high, low, close, vwap, volume)) AS versions,
       first(close ORDER BY feed_id) AS first_close, last(close ORDER BY feed_id) AS last_close,
       first(volume ORDER BY feed_id) AS first_volume, last(volume ORDER BY feed_id) AS last_volume
FROM valid GROUP BY ticker, trade_date HAVING versions > 1
"""


def prev_close_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose ``prev_close`` differs from the prior bar's close, suggesting a split, revision or gap."""
    return deliveries.find_prev_close_mismatches(
        to_raw_bars(Tables(spark, data_dir).read("price_feed"))
    )


PREV_CLOSE_BREAKS_SQL = f"""
WITH {FEED_CTE}
SELECT ticker, trade_date, lag(trade_date) OVER w AS prior_date, lag(close) OVER w AS prior_close, prev_close,
       prev_close / prior_close AS ratio
FROM feed_bars WINDOW w AS ({TICKER_WINDOW}) QUALIFY prev_close <> 0 AND prev_close <> prior_close
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-arrival delays per trade date, counting bars that arrive after the daily lookback window."""
    return deliveries.summarize_lateness(
        to_raw_bars(Tables(spark, data_dir).read("price_feed"))
    )


FEED_LATENESS_SQL = f"""
WITH {FEED_CTE}
SELECT trade_date, count(*) AS bars, count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS within_lookback, count(*) FILTER (delay > 7) AS needs_backfill,
       max(delay)::INT AS max_delay_days
FROM (SELECT trade_date, min(landed_at)::DATE - trade_date AS delay FROM valid GROUP BY ticker, trade_date)
GROUP BY trade_date
"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts over the trailing week of deliveries for each landing date."""
    return deliveries.estimate_coverage(
        to_raw_bars(Tables(spark, data_dir).read("price_feed"))
    )


EXACT_FEED_COVERAGE_SQL = f"""
WITH {FEED_CTE}, keyed AS (SELECT *, landed_at::DATE AS day FROM feed WHERE ticker IS NOT NULL AND trade_date IS NOT NULL)
SELECT landed_date, count(*) AS total_rows, count(DISTINCT ticker) AS tickers,
       count(DISTINCT (ticker, trade_date)) AS bars
FROM (SELECT DISTINCT day AS landed_date FROM keyed) JOIN keyed ON day BETWEEN landed_date - 7 AND landed_date
GROUP BY landed_date
"""
