"""Queries that run individual ingestion stages over the full feed, for tracing how and why a bar was loaded or dropped."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from closebell.functions.dates import trade_date, trailing_date_range
from closebell.operators import quarantine, star, validation
from closebell.operators.loading import select_fact_columns
from closebell.plans import ingest
from closebell.plans.maintenance import purge_errors
from closebell.plans.runs import Run
from closebell.queries.common import NOW, TODAY, read_inserted_bars, create_working_copy
from closebell.queries.feed import FILE_RECORDS_CTE
from closebell.queries.loads import read_audit_row, get_ingest_inputs, build_ingest_ctes
from closebell.queries.sql_parts import FEED_CTE, STORED_VALUES, select_insertable_rows
from closebell.schemas import BAR_KEY, RAW_BAR_COLUMNS
from closebell.settings import LOOKBACK_DAYS
from closebell.sources import feed, feed_files
from closebell.sources.warehouse import Tables, Warehouse

_RAW_BAR_COLUMNS_SQL = ", ".join(RAW_BAR_COLUMNS)


def watchlist_scan(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the raw bars the daily load fetches: watchlist tickers in the lookback window. Skipped files are logged."""
    tables = Tables(spark, data_dir)
    feed_df = feed.read_feed(spark, tables.path("price_feed"), skip_broken_files=True)
    feed.skipped_input(feed_df)
    tickers_df = feed.get_watchlist_tickers(tables.read("watchlist"))
    return feed.fetch_bars(
        feed_df, tickers_df, *trailing_date_range(today, LOOKBACK_DAYS)
    ).select(*RAW_BAR_COLUMNS)


WATCHLIST_SCAN_SQL = (
    f"WITH {build_ingest_ctes('2026-06-23')} SELECT {_RAW_BAR_COLUMNS_SQL} FROM fetched"
)


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text files into raw bars, mapping exchange headers in any order to canonical columns and dropping the rest."""
    lines_df = feed_files.parse_lines(Tables(spark, data_dir).read("feed_files"))
    return feed.to_raw_bars(feed_files.get_valid_records(lines_df)).select(
        *RAW_BAR_COLUMNS
    )


CANONICAL_COLUMNS_SQL = f"WITH {FILE_RECORDS_CTE} SELECT {_RAW_BAR_COLUMNS_SQL} FROM records WHERE good AND series = 'EQ'"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed feed and the text files into one batch of raw bars, keeping duplicates."""
    batches = [_read_raw_bars(spark, data_dir), canonical_columns(spark, data_dir)]
    return feed.union_batches(spark, batches).select(*RAW_BAR_COLUMNS)


UNION_BATCHES_SQL = f"WITH {FEED_CTE} SELECT {_RAW_BAR_COLUMNS_SQL} FROM feed UNION ALL ({CANONICAL_COLUMNS_SQL})"


def trade_date_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's UTC timestamp and the trade date derived from it."""
    feed_df = Tables(spark, data_dir).read("price_feed")
    return feed_df.select(
        "feed_id", "bar_ts", trade_date(col("bar_ts")).alias("trade_date")
    )


TRADE_DATE_CORRECTION_SQL = "SELECT feed_id, bar_ts, (bar_ts + INTERVAL 330 MINUTE)::DATE AS trade_date FROM price_feed"


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with NaN prices replaced by null."""
    return validation.nan_to_null(Tables(spark, data_dir).read("price_feed"))


NAN_TO_NULL_SQL = """
SELECT feed_id, landed_at, symbol, series, bar_ts,
       if(isnan(COLUMNS('open|high|low|close|vwap')), NULL, COLUMNS('open|high|low|close|vwap')), volume, remark
FROM price_feed
"""


def _build_rejects_sql(error_type: str) -> str:
    return f"WITH {FEED_CTE} SELECT feed_id, {_RAW_BAR_COLUMNS_SQL} FROM feed WHERE error_type = '{error_type}'"


def reject_null_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows rejected for a null close."""
    return _get_rejects_by_type(spark, data_dir, validation.NULL_CLOSE)


REJECT_NULL_CLOSE_SQL = _build_rejects_sql("NULL_CLOSE")


def reject_invalid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows rejected for a zero or negative close."""
    return _get_rejects_by_type(spark, data_dir, validation.INVALID_PRICE)


REJECT_INVALID_PRICE_SQL = _build_rejects_sql("INVALID_PRICE")


def reject_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that have a valid close but are rejected because the high is below the low."""
    return _get_rejects_by_type(spark, data_dir, validation.OHLC_INVALID)


REJECT_OHLC_SQL = _build_rejects_sql("OHLC_INVALID")


def reject_price_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the otherwise valid feed rows rejected because the close differs from the previous close by more than 50%."""
    return _get_rejects_by_type(spark, data_dir, validation.PRICE_ANOMALY)


REJECT_PRICE_ANOMALY_SQL = _build_rejects_sql("PRICE_ANOMALY")


def reject_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each rejected feed row to the JSON payload that the error log would store."""
    return validation.validate(_read_raw_bars(spark, data_dir)).rejects.select(
        "feed_id", quarantine.serialize_payload().alias("raw_data")
    )


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error records that the next run would log for the full feed, without writing them."""
    last_run_id = (
        Tables(spark, data_dir).read("ingest_runs").agg(F.max("run_id")).first()[0]
    )
    return quarantine.build_error_records(
        validation.validate(_read_raw_bars(spark, data_dir)).rejects,
        (last_run_id or 0) + 1,
    )


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stock and date surrogate keys of each valid feed row. A key is null if its dimension has no match."""
    tables = Tables(spark, data_dir)
    keyed_df = star.resolve_keys(
        validation.validate(_read_raw_bars(spark, data_dir)).clean,
        tables.stocks(),
        tables.calendar(),
    )
    return keyed_df.select("feed_id", *BAR_KEY, "stock_id", "date_id")


RESOLVE_KEYS_SQL = f"""
WITH {FEED_CTE}
SELECT feed_id, ticker, trade_date, stock_id, date_id
FROM feed LEFT JOIN dim_stock USING (ticker) LEFT JOIN dim_date ON full_date = trade_date WHERE error_type IS NULL
"""


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record of each bar with resolved keys, projected to the fact table's columns and types."""
    keyed_df = ingest.prepare_keyed_bars(
        Tables(spark, data_dir),
        validation.validate(_read_raw_bars(spark, data_dir)).clean,
    )
    return select_fact_columns(star.filter_resolved(keyed_df))


FACT_PROJECTION_SQL = f"""
WITH {FEED_CTE}
SELECT stock_id, date_id, {STORED_VALUES}
FROM feed_bars JOIN dim_stock USING (ticker) JOIN dim_date ON full_date = trade_date
"""


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid feed bars that are not yet in the fact table, and return them."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.load_validated_rows(
        warehouse,
        validation.validate(_read_raw_bars(spark, data_dir)).clean,
        "whole-feed",
    )
    return read_inserted_bars(warehouse)


FACT_LOAD_SQL = f"WITH {FEED_CTE} SELECT * EXCLUDE (stock_id, date_id) FROM {select_insertable_rows('feed_bars')}"


def _ingest_summary_sql(start_date: str) -> str:
    return f"""
WITH {build_ingest_ctes(start_date)}
SELECT run_id, status, rows_fetched, rows_inserted, rows_rejected,
       (SELECT count(*) FROM fetched LEFT JOIN dim_stock USING (ticker) LEFT JOIN dim_date ON full_date = trade_date
        WHERE error_type IS NULL AND (stock_id IS NULL OR date_id IS NULL)) AS rows_unresolved
FROM run
"""


def ingest_run(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily load and return its row counts, including the unresolved count that the audit row omits."""
    warehouse = create_working_copy(spark, data_dir)
    return _summarize_run(
        warehouse,
        ingest.ingest_feed(warehouse, *get_ingest_inputs(spark, data_dir), today),
    )


INGEST_RUN_SQL = _ingest_summary_sql("2026-06-23")


def backfill(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the 90-day backfill and return the same row counts as :func:`ingest_run`."""
    warehouse = create_working_copy(spark, data_dir)
    return _summarize_run(
        warehouse,
        ingest.backfill(warehouse, *get_ingest_inputs(spark, data_dir), today),
    )


BACKFILL_SQL = _ingest_summary_sql("2026-04-01")


def error_retention(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Purge errors older than 90 days, and return the deleted and remaining row counts."""
    warehouse = create_working_copy(spark, data_dir)
    deleted_count = lit(purge_errors(warehouse, now)).cast("long")
    return warehouse.read("error_log").agg(
        deleted_count.alias("deleted"), count("*").alias("remaining")
    )


ERROR_RETENTION_SQL = """
SELECT count(*) FILTER (logged_at < TIMESTAMP '2026-04-01 16:00:00') AS deleted, count(*) - deleted AS remaining
FROM error_log
"""


def _read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.to_raw_bars(Tables(spark, data_dir).read("price_feed"))


def _get_rejects_by_type(
    spark: SparkSession, data_dir: str, error_type: str
) -> DataFrame:
    rejects_df = validation.validate(_read_raw_bars(spark, data_dir)).rejects
    return rejects_df.filter(col("error_type") == error_type).select(
        "feed_id", *RAW_BAR_COLUMNS
    )


def _summarize_run(warehouse: Warehouse, run: Run) -> DataFrame:
    audit_df = read_audit_row(warehouse, run).select(
        "run_id", "status", "rows_fetched", "rows_inserted", "rows_rejected"
    )
    return audit_df.withColumn("rows_unresolved", lit(run.rows_unresolved).cast("long"))
