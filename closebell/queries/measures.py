"""Individual metrics and data quality checks, for consumers that do not need a full report.

Most queries select from an operator that computes several metrics at once. Spark prunes unused aggregates,
windows and columns, so each query only computes what it selects.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell.operators import audit, indicators, quality, snapshot, volume
from closebell.operators.star import with_stock_attributes
from closebell.plans import monitoring, setup
from closebell.queries.common import TODAY
from closebell.queries.health import CHECK_VERDICTS_SQL
from closebell.queries.series import (
    TECHNICALS_SQL,
    apply_operator_by_ticker,
    technicals,
)
from closebell.queries.sql_parts import (
    BARS_CTE,
    BASELINES_CTE,
    TICKER_WINDOW,
    LAST_30_DAYS,
    LAST_365_DAYS,
    moving_average,
)
from closebell.queries.upkeep import SNAPSHOT_SQL, snapshot_refresh
from closebell.schemas import BAR_VALUE_COLUMNS, CORE_TABLES
from closebell.settings import MONTH_DAYS, RETURN_LAGS, SMA_LENGTHS, YEAR_DAYS
from closebell.sources.scratch import materialize
from closebell.sources.warehouse import Tables

_BAR_COLUMNS = ("stock_id", "trade_date", *BAR_VALUE_COLUMNS)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars with their surrogate keys replaced by ticker, company name, sector and trade date."""
    tables = Tables(spark, data_dir)
    return with_stock_attributes(
        tables.bars().select(*_BAR_COLUMNS), tables.stocks(), *snapshot.STOCK_ATTRIBUTES
    )


STAR_JOIN_SQL = f"WITH {BARS_CTE} SELECT ticker, company_name, sector, trade_date, {', '.join(BAR_VALUE_COLUMNS)} FROM bars"


def trailing_window(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = MONTH_DAYS
) -> DataFrame:
    """Return the bars in the trailing window. Both bounds are inclusive, so the default 30 days span 31 dates."""
    tables = Tables(spark, data_dir)
    return with_stock_attributes(
        tables.recent_bars(today, days).select(*_BAR_COLUMNS), tables.stocks(), "ticker"
    )


TRAILING_WINDOW_SQL = f"WITH {BARS_CTE} SELECT ticker, trade_date, {', '.join(BAR_VALUE_COLUMNS)} FROM bars WHERE {LAST_30_DAYS}"


def stock_snapshot(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the per-stock snapshot directly from the bars without persisting it."""
    tables = Tables(spark, data_dir)
    return snapshot.build_stock_snapshot(tables.bars(), tables.stocks(), today)


def snapshot_leaders(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Refresh the snapshot table and return the top five stocks by 30-day return."""
    return snapshot.get_top_performers(snapshot_refresh(spark, data_dir, today))


SNAPSHOT_LEADERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY return_30d_pct DESC NULLS LAST, ticker))::INT AS position, ticker, return_30d_pct
FROM ({SNAPSHOT_SQL}) QUALIFY position <= 5
"""


def latest_bar(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the date, close, VWAP and volume of each stock's latest bar, regardless of its age."""
    measures = apply_operator_by_ticker(
        spark, data_dir, lambda bars: snapshot.compute_stock_measures(bars, today)
    )
    return measures.select(
        "ticker", "latest_date", "latest_close", "latest_vwap", "latest_volume"
    )


LATEST_BAR_SQL = f"SELECT ticker, COLUMNS('latest_') FROM ({SNAPSHOT_SQL}) WHERE latest_date IS NOT NULL"


def range_52w(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the 52-week high and low of each stock that traded in the last 365 days."""
    return _compute_recent_measures(spark, data_dir, today, YEAR_DAYS).select(
        "ticker", "high_52w", "low_52w"
    )


RANGE_52W_SQL = f"""
WITH {BARS_CTE} SELECT ticker, max(high) AS high_52w, min(low) AS low_52w FROM bars WHERE {LAST_365_DAYS} GROUP BY ticker
"""


def trailing_30d_stats(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the mean volume and the return of each stock that traded in the last 30 days."""
    return _compute_recent_measures(spark, data_dir, today, MONTH_DAYS).select(
        "ticker", "avg_vol_30d", "return_30d_pct"
    )


TRAILING_30D_STATS_SQL = f"""
SELECT ticker, avg_vol_30d, return_30d_pct FROM ({SNAPSHOT_SQL}) WHERE latest_date >= DATE '2026-05-31'
"""


def volume_baseline(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the unrounded mean and sample standard deviation of each stock's volume over the last 30 days."""
    tables = Tables(spark, data_dir)
    baselines = with_stock_attributes(
        volume.compute_baselines(tables.recent_bars(today, MONTH_DAYS)),
        tables.stocks(),
        "ticker",
    )
    return baselines.select("ticker", "baseline.mean", "baseline.deviation").toDF(
        "ticker", "mean_volume", "stddev_volume"
    )


VOLUME_BASELINE_SQL = f"""
WITH {BARS_CTE}, {BASELINES_CTE} SELECT ticker, mean AS mean_volume, deviation AS stddev_volume FROM baselines
"""


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its 7-bar and 30-bar moving averages over the stock's full history."""
    bars_with_averages = apply_operator_by_ticker(
        spark, data_dir, indicators.with_report_averages
    )
    return bars_with_averages.select("ticker", "trade_date", "close", "ma_7d", "ma_30d")


MOVING_AVERAGES_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, close, {moving_average(7, 2)} AS ma_7d, {moving_average(30, 2)} AS ma_30d FROM bars
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns, excluding bars whose previous close is missing or zero."""
    returns = apply_operator_by_ticker(spark, data_dir, indicators.with_daily_return)
    return returns.select("ticker", "trade_date", "daily_return").filter(
        col("daily_return").isNotNull()
    )


DAILY_RETURNS_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, close / nullif(lag(close) OVER ({TICKER_WINDOW}), 0) - 1 AS daily_return
FROM bars QUALIFY daily_return IS NOT NULL
"""


def series_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each stock's bar count and latest close within the indicator lookback window."""
    return technicals(spark, data_dir, today).select(
        "ticker", "data_points", "latest_close"
    )


SERIES_SUMMARY_SQL = f"SELECT ticker, data_points, latest_close FROM ({TECHNICALS_SQL})"


def sma(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each stock's latest 20-, 50- and 200-bar simple moving averages, or null if it has too few bars."""
    return technicals(spark, data_dir, today).select(
        "ticker", *(f"sma_{n}" for n in SMA_LENGTHS)
    )


SMA_SQL = f"SELECT ticker, sma_20, sma_50, sma_200 FROM ({TECHNICALS_SQL})"


def trend_vs_sma(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Classify each stock's latest close as above or below its 50-bar SMA."""
    return technicals(spark, data_dir, today).select(
        "ticker", "latest_close", "sma_50", "trend_vs_sma_50"
    )


TREND_VS_SMA_SQL = (
    f"SELECT ticker, latest_close, sma_50, trend_vs_sma_50 FROM ({TECHNICALS_SQL})"
)


def trailing_returns(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each stock's trailing one-, three- and six-month returns, with periods measured in bars."""
    return technicals(spark, data_dir, today).select("ticker", *RETURN_LAGS)


TRAILING_RETURNS_SQL = f"SELECT ticker, return_1m_pct, return_3m_pct, return_6m_pct FROM ({TECHNICALS_SQL})"


def annualized_volatility(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the annualized standard deviation of each stock's daily returns over the lookback window."""
    return technicals(spark, data_dir, today).select(
        "ticker", "annualized_volatility_pct"
    )


ANNUALIZED_VOLATILITY_SQL = (
    f"SELECT ticker, annualized_volatility_pct FROM ({TECHNICALS_SQL})"
)


def max_drawdown(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each stock's largest peak-to-trough decline within the lookback window."""
    return technicals(spark, data_dir, today).select("ticker", "max_drawdown_pct")


MAX_DRAWDOWN_SQL = f"SELECT ticker, max_drawdown_pct FROM ({TECHNICALS_SQL})"


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five core warehouse tables."""
    return setup.count_table_rows(Tables(spark, data_dir))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in CORE_TABLES
)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record of the latest ingest run."""
    return audit.get_latest_run(Tables(spark, data_dir).read("ingest_runs"))


LATEST_RUN_SQL = (
    "SELECT * FROM ingest_runs WHERE run_id = (SELECT max(run_id) FROM ingest_runs)"
)


def check_freshness(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Check that the latest stored bar is within the freshness threshold."""
    tables = Tables(spark, data_dir)
    return quality.check_freshness(tables.facts(), tables.calendar(), today)


def check_row_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table meets the minimum row count."""
    return quality.check_row_volume(Tables(spark, data_dir).facts())


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every active stock has at least one bar. On failure, return one result row per missing ticker."""
    tables = Tables(spark, data_dir)
    missing_tickers = materialize(
        quality.find_missing_stocks(tables.facts(), tables.stocks()).select("ticker"),
        "missing",
    )
    return quality.with_missing_tickers(
        quality.check_completeness(missing_tickers), missing_tickers
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stock has at most one bar per trade date."""
    return quality.check_duplicates(Tables(spark, data_dir).facts())


def check_price_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all stored closes are positive and no bar's high is below its low."""
    return quality.check_price_sanity(Tables(spark, data_dir).facts())


def check_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the error log's row count exceeds the warning threshold."""
    return quality.check_error_rate(Tables(spark, data_dir).read("error_log"))


def quality_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the six post-load data quality checks in order. The completeness check has one row per missing ticker."""
    return quality.with_missing_tickers(
        *monitoring.health_checks(Tables(spark, data_dir), today)
    )


CHECKS_WITH_MISSING_SQL = f"""
SELECT position, name, status, measured, ticker AS missing_ticker
FROM ({CHECK_VERDICTS_SQL})
LEFT JOIN (FROM dim_stock ANTI JOIN fact_prices USING (stock_id) WHERE is_active) ON name = 'completeness'
"""


def quality_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize the six data quality checks in one row with the worst status, failed checks and exit code."""
    return quality.summarize_report(
        monitoring.health_checks(Tables(spark, data_dir), today).checks
    ).drop("checks")


QUALITY_SUMMARY_SQL = f"""
SELECT worst_status, exit_code = 0 AS ok,
       coalesce(string_agg(name, ', ' ORDER BY position) FILTER (status = 'FAIL'), '') AS failed_checks, exit_code
FROM ({CHECK_VERDICTS_SQL}) GROUP BY worst_status, exit_code
"""


def _compute_recent_measures(
    spark: SparkSession, data_dir: str, today: date, days: int
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_stock_attributes(
        snapshot.compute_stock_measures(tables.recent_bars(today, days), today),
        tables.stocks(),
        "ticker",
    )
