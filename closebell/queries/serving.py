"""Serving-layer queries: lookup requests, SQL views and exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import lookups
from closebell.operators.snapshot import STOCK_ATTRIBUTES
from closebell.operators.star import with_stock_attributes
from closebell.plans import views
from closebell.plans.maintenance import refresh_snapshot
from closebell.queries.common import TODAY, create_working_copy
from closebell.queries.sql_parts import (
    BARS_CTE,
    INDICATOR_COLUMNS,
    SNAPSHOT_CTE,
    indicators,
    is_spike,
    moving_average,
)
from closebell.queries.upkeep import snapshot_refresh
from closebell.schemas import BAR_VALUE_COLUMNS
from closebell.sources.export import export_json
from closebell.sources.scratch import new_scratch_path
from closebell.sources.warehouse import Tables

_REQUESTS_CTE = """requests AS (
    SELECT * REPLACE (upper(ticker) AS ticker, coalesce(lookback_days, 400) AS lookback_days), requested_at::DATE AS day
    FROM lookup_requests
)"""

_REQUEST_WINDOW = "PARTITION BY request_id ORDER BY trade_date"


def quote_lookup(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Refresh the snapshot table and join the quote requests to it."""
    return lookups.lookup_quotes(
        Tables(spark, data_dir).read("lookup_requests"),
        snapshot_refresh(spark, data_dir, today),
    )


QUOTE_LOOKUP_SQL = f"""
WITH {BARS_CTE}, {SNAPSHOT_CTE}, {_REQUESTS_CTE}
SELECT request_id, snapshot.* EXCLUDE (avg_vol_30d) FROM requests JOIN snapshot USING (ticker) WHERE kind = 'quote'
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars in each history request's date range, with moving averages computed within that range."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_price_histories(
        tables.read("lookup_requests"), tables.bars(), tables.stocks()
    )


PRICE_HISTORY_SQL = f"""
WITH {BARS_CTE}, {_REQUESTS_CTE}
SELECT request_id, ticker, trade_date, open, high, low, close, vwap, volume,
       {moving_average(7, 2, _REQUEST_WINDOW)} AS ma_7d, {moving_average(30, 2, _REQUEST_WINDOW)} AS ma_30d
FROM requests JOIN bars USING (ticker)
WHERE kind = 'history'
  AND trade_date BETWEEN coalesce(from_date, coalesce(to_date, day) - 90) AND coalesce(to_date, day)
"""


def technicals_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators for each technicals request over the requested lookback window."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_technicals(
        tables.read("lookup_requests"), tables.bars(), tables.stocks()
    )


TECHNICALS_LOOKUP_SQL = f"""
WITH {BARS_CTE}, {_REQUESTS_CTE}, asked AS (
    SELECT request_id, ticker, lookback_days, trade_date, close FROM requests JOIN bars USING (ticker)
    WHERE kind = 'technicals' AND day - trade_date BETWEEN 0 AND lookback_days
)
SELECT request_id, ticker, lookback_days, trade_date AS as_of, data_points, {INDICATOR_COLUMNS}
FROM {indicators("asked", "request_id")} WHERE is_last
"""


def point_in_time_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar available as of each quote request, with its staleness in days."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_point_in_time_quotes(
        tables.read("lookup_requests"), tables.bars(), tables.stocks()
    )


POINT_IN_TIME_QUOTES_SQL = f"""
WITH {BARS_CTE}, {_REQUESTS_CTE}
SELECT request_id, d.ticker, max(trade_date) AS latest_date, arg_max(close, trade_date) AS latest_close,
       (day - max(trade_date))::INT AS staleness_days
FROM requests JOIN dim_stock d USING (ticker)
LEFT JOIN bars b ON b.stock_id = d.stock_id AND b.created_at <= requested_at
WHERE kind = 'quote' GROUP BY request_id, d.ticker, day
"""


def known_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each requested ticker exists in the stock dimension, both as entered and uppercased."""
    tables = Tables(spark, data_dir)
    return lookups.match_requested_tickers(
        tables.read("lookup_requests"), tables.stocks()
    )


KNOWN_TICKERS_SQL = """
SELECT r.ticker, count(*) AS requests, r.ticker IN (SELECT ticker FROM dim_stock) AS known_as_typed,
       upper(r.ticker) IN (SELECT ticker FROM dim_stock) AS known_upper
FROM lookup_requests r WHERE r.ticker IS NOT NULL GROUP BY r.ticker
"""


def frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for at least 0.5% of all requests, with approximate counts."""
    return lookups.find_frequent_tickers(
        Tables(spark, data_dir).read("lookup_requests")
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars with their stock attributes and trade dates as JSON Lines, and return the exported records."""
    tables = Tables(spark, data_dir)
    bars = tables.bars().select(
        "stock_id", "trade_date", *BAR_VALUE_COLUMNS, "created_at"
    )
    return export_json(
        with_stock_attributes(bars, tables.stocks(), *STOCK_ATTRIBUTES),
        new_scratch_path(spark, "export"),
    )


JSON_EXPORT_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, company_name, sector, trade_date::VARCHAR AS trade_date, open::DOUBLE AS open, high::DOUBLE AS high,
       low::DOUBLE AS low, close::DOUBLE AS close, vwap::DOUBLE AS vwap, volume,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at
FROM bars
"""


def sql_views(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Register the analytics as SQL views and query a sector overview using only those views."""
    warehouse = create_working_copy(spark, data_dir)
    refresh_snapshot(warehouse, today)
    views.publish_views(warehouse, today)
    return views.query_sector_overview(spark)


SECTOR_OVERVIEW_SQL = f"""
WITH {BARS_CTE}, {SNAPSHOT_CTE}, traded AS (
    SELECT sector, count(*) FILTER (trade_date <= DATE '2026-06-30' AND {is_spike("volume")}) AS spikes,
           count(DISTINCT (year, week_number)) AS traded_weeks
    FROM bars LEFT JOIN baselines USING (ticker) GROUP BY sector
)
SELECT p.sector, count(*) AS stocks, count(*) FILTER (return_30d_pct > 0) AS gainers,
       coalesce(max(spikes), 0) AS anomaly_days, coalesce(max(traded_weeks), 0) AS weeks
FROM snapshot p LEFT JOIN traded t ON p.sector IS NOT DISTINCT FROM t.sector GROUP BY p.sector
"""
