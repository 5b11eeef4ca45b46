"""Time series queries over each stock's price history."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import history, indicators, smoothing, snapshot
from closebell.operators.star import with_stock_attributes
from closebell.queries import sql_parts
from closebell.queries.common import TODAY
from closebell.queries.sql_parts import (
    BARS_CTE,
    TICKER_WINDOW,
    INDICATOR_COLUMNS,
    LAST_400_DAYS,
    moving_average,
    percent_change,
    rounded_quotient,
)
from closebell.schemas import BAR_VALUE_COLUMNS
from closebell.settings import TECHNICALS_DAYS
from closebell.sources.warehouse import Tables

_ALL_INDICATORS_SQL = sql_parts.indicators("bars", "ticker")


def apply_operator_by_ticker(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to all stored bars and replace stock IDs with tickers in the result."""
    tables = Tables(spark, data_dir)
    return with_stock_attributes(operator(tables.bars()), tables.stocks(), "ticker")


def ticker_report(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each stock's year-to-date bars with their 7-bar and 30-bar moving averages."""
    tables = Tables(spark, data_dir)
    bars = tables.bars_between(date(today.year, 1, 1), today).select(
        "stock_id", "trade_date", *BAR_VALUE_COLUMNS
    )
    return with_stock_attributes(
        indicators.with_report_averages(bars), tables.stocks(), "ticker"
    )


TICKER_REPORT_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, open, high, low, close, vwap, volume,
       {moving_average(7, 2)} AS ma_7d, {moving_average(30, 2)} AS ma_30d
FROM bars WHERE trade_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
"""


def technicals(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each stock's moving averages, trend, trailing returns, volatility and drawdown over the last 400 days."""
    tables = Tables(spark, data_dir)
    return indicators.compute_market_technicals(
        tables.recent_bars(today, TECHNICALS_DAYS), tables.stocks()
    )


TECHNICALS_SQL = f"""
WITH {BARS_CTE}, latest AS (
    SELECT * FROM {sql_parts.indicators(f"(SELECT * FROM bars WHERE {LAST_400_DAYS})", "ticker")} WHERE is_last
)
SELECT ticker, trade_date AS as_of, coalesce(data_points, 0) AS data_points, {INDICATOR_COLUMNS}
FROM dim_stock LEFT JOIN latest USING (ticker)
"""


def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time indicators for every stock and trade date, with no lookahead."""
    return apply_operator_by_ticker(spark, data_dir, indicators.indicator_history)


INDICATOR_HISTORY_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, close, daily_return, sma_20, sma_50, sma_200, return_1m_pct, return_3m_pct, return_6m_pct,
       annualized_volatility_pct, max_drawdown_pct
FROM {_ALL_INDICATORS_SQL}
"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-bar exponential moving averages for every bar."""
    tables = Tables(spark, data_dir)
    return smoothing.compute_exponential_averages(tables.bars(), tables.stocks())


EXPONENTIAL_AVERAGES_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, close,
       list_reduce(closes, lambda level, x: 2 / 21 * x + (1 - 2 / 21) * level) AS ema_20,
       list_reduce(closes, lambda level, x: 2 / 51 * x + (1 - 2 / 51) * level) AS ema_50,
       list_reduce(closes, lambda level, x: 2 / 201 * x + (1 - 2 / 201) * level) AS ema_200
FROM (SELECT *, list(close::DOUBLE) OVER ({TICKER_WINDOW}) AS closes FROM bars)
"""


def snapshot_history(
    spark: SparkSession, data_dir: str, today: date = TODAY, months: int = 18
) -> DataFrame:
    """Build the per-stock snapshot as of each of the last ``months`` month ends."""
    tables = Tables(spark, data_dir)
    return snapshot.build_snapshot_history(
        tables.bars(), tables.stocks(), snapshot.get_month_ends(today, months)
    )


SNAPSHOT_HISTORY_SQL = f"""
WITH {BARS_CTE}, seen AS (
    SELECT *, trade_date >= as_of - 30 AS in_month, trade_date >= as_of - 365 AS in_year
    FROM (SELECT last_day(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))) AS as_of)
    JOIN bars ON trade_date <= as_of
)
SELECT as_of, ticker, max(trade_date) AS latest_date, arg_max(close, trade_date) AS latest_close,
       max(high) FILTER (in_year) AS high_52w, min(low) FILTER (in_year) AS low_52w,
       {rounded_quotient("sum(volume) FILTER (in_month)", "count(volume) FILTER (in_month)", 0)} AS avg_vol_30d,
       {percent_change("arg_min(close, trade_date) FILTER (in_month)", "arg_max(close, trade_date)")} AS return_30d_pct
FROM seen GROUP BY as_of, ticker
"""


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the close crosses its 50-bar SMA, with each new trend's duration in bars."""
    return apply_operator_by_ticker(spark, data_dir, history.trend_changes)


TREND_CHANGES_SQL = f"""
WITH {BARS_CTE}, marked AS (
    SELECT *, coalesce(trend <> lag(trend) OVER ({TICKER_WINDOW}), false) AS changed FROM {_ALL_INDICATORS_SQL}
)
SELECT ticker, trade_date, trend, close, sma_50, count(*) OVER (PARTITION BY ticker, spell) AS bars_held
FROM (SELECT *, sum(changed::INT) OVER ({TICKER_WINDOW}) AS spell FROM marked) QUALIFY changed
"""


def range_breakouts_52w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every new 52-week high and low, along with the prior high or low."""
    return apply_operator_by_ticker(spark, data_dir, history.range_breakouts)


RANGE_BREAKOUTS_52W_SQL = f"""
WITH {BARS_CTE}, ranged AS (
    SELECT *, max(high) OVER w AS top, min(low) OVER w AS bottom
    FROM bars WINDOW w AS ({TICKER_WINDOW} RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT ticker, trade_date, 'high' AS side, high AS price, top AS prior_extreme FROM ranged WHERE high > top
UNION ALL
SELECT ticker, trade_date, 'low', low, bottom FROM ranged WHERE low < bottom
"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough, depth, duration and recovery date."""
    return apply_operator_by_ticker(spark, data_dir, history.drawdown_episodes)


DRAWDOWN_EPISODES_SQL = f"""
WITH {BARS_CTE}, marked AS (
    SELECT *, close < max(close) OVER w AS under, lag(trade_date) OVER w AS date_before,
           lag(close) OVER w AS close_before, lead(trade_date) OVER w AS date_after
    FROM bars WHERE close > 0 WINDOW w AS ({TICKER_WINDOW})
)
SELECT ticker, min(date_before) AS peak_date, first(close_before ORDER BY trade_date) AS peak_close,
       first(trade_date ORDER BY close, trade_date) AS trough_date, min(close) AS trough_close,
       last(date_after ORDER BY trade_date) AS recovery_date, count(*) AS bars_under,
       {percent_change("peak_close", "trough_close")} AS drawdown_pct
FROM (SELECT *, count(*) FILTER (NOT under) OVER ({TICKER_WINDOW}) AS episode FROM marked)
WHERE under GROUP BY ticker, episode
"""


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock's daily bars into weekly, monthly and quarterly bars."""
    return apply_operator_by_ticker(spark, data_dir, history.period_bars)


PERIOD_BARS_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, grain, date_trunc(grain, trade_date)::DATE AS period_start, first(b.open ORDER BY trade_date) AS open,
       max(b.high) AS high, min(b.low) AS low, last(b.close ORDER BY trade_date) AS close,
       sum(b.vwap::DECIMAL(38, 4) * b.volume) / nullif(sum(b.volume) FILTER (b.vwap IS NOT NULL), 0) AS vwap,
       sum(b.volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM bars) b GROUP BY ticker, grain, period_start
"""
