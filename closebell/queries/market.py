"""Market-wide queries: sector performance, top movers, volume anomalies and stock screening."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell.api import MarketDataClient
from closebell.operators import movers, screening, sectors, volume
from closebell.queries.common import TODAY
from closebell.queries.sql_parts import (
    BARS_CTE,
    BASELINES_CTE,
    TICKER_WINDOW,
    LAST_30_DAYS,
    LAST_365_DAYS,
    MEAN_INTRADAY_RETURN,
    MOVERS_CTE,
    RETURNS_CTE,
    Z_SCORE,
    indicators,
    is_spike,
    rounded_quotient,
    volume_moments,
)
from closebell.settings import MONTH_DAYS
from closebell.sources.warehouse import Tables

_ROLLING_MOMENTS_SQL = volume_moments(
    f"OVER ({TICKER_WINDOW} RANGE INTERVAL 30 DAY PRECEDING)"
)


def sector_weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean open-to-close return, total volume and stock count per sector and week, latest week first."""
    return MarketDataClient(Tables(spark, data_dir), TODAY).sector_performance()


SECTOR_WEEKLY_PERFORMANCE_SQL = f"""
WITH {BARS_CTE}
SELECT sector, year, week_number, {MEAN_INTRADAY_RETURN} AS avg_daily_return_pct,
       sum(volume)::BIGINT AS total_volume, count(DISTINCT ticker) AS stocks_in_sector
FROM bars GROUP BY sector, year, week_number
"""


def sector_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sector performance by month, quarter and year, with sector subtotals and a market total."""
    tables = Tables(spark, data_dir)
    return sectors.compute_calendar_rollup(tables.bars(), tables.stocks())


SECTOR_CALENDAR_ROLLUP_SQL = f"""
WITH {BARS_CTE}
SELECT CASE grouping(sector, year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'sector' ELSE 'market' END AS grain,
       sector, year, quarter, month, count(*) AS bars, count(DISTINCT ticker) AS stocks,
       {MEAN_INTRADAY_RETURN} AS avg_daily_return_pct, sum(volume)::BIGINT AS total_volume
FROM bars GROUP BY ROLLUP (sector, year, quarter, month) HAVING count(*) > 0
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and stocks above their 50-bar SMA per trade date and sector."""
    tables = Tables(spark, data_dir)
    return sectors.compute_market_breadth(tables.bars(), tables.stocks())


MARKET_BREADTH_SQL = f"""
WITH {BARS_CTE}
SELECT trade_date, sector, count(*) AS stocks, count(*) FILTER (close > previous) AS advancers,
       count(*) FILTER (close < previous) AS decliners, count(*) FILTER (close = previous) AS unchanged,
       count(sma_50) AS with_sma_50, count(*) FILTER (trend = 'above') AS above_sma_50
FROM (SELECT *, lag(close) OVER ({TICKER_WINDOW}) AS previous FROM {indicators("bars", "ticker")})
GROUP BY trade_date, sector
"""


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted price index per sector, compounded from a base of 100."""
    tables = Tables(spark, data_dir)
    return sectors.compute_equal_weighted_index(tables.bars(), tables.stocks())


SECTOR_INDEX_SQL = f"""
WITH {BARS_CTE}, {RETURNS_CTE}
SELECT sector, trade_date, count(*) AS stocks, avg(r) AS mean_return,
       100 * product(1 + avg(r)) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM returns GROUP BY sector, trade_date
"""


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail volume percentiles per sector and month as liquidity benchmarks."""
    tables = Tables(spark, data_dir)
    return sectors.compute_volume_percentiles(tables.bars(), tables.stocks())


def movers_30d(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each stock's first-to-last close return over the trailing 30 days, ordered by ticker."""
    tables = Tables(spark, data_dir)
    return movers.compute_movers(
        tables.recent_bars(today, MONTH_DAYS), tables.stocks()
    ).orderBy("ticker")


MOVERS_30D_SQL = f"WITH {BARS_CTE}, {MOVERS_CTE} SELECT * FROM movers"


def top_movers(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the top ten stocks by 30-day return, computed directly from the bars."""
    return MarketDataClient(Tables(spark, data_dir), today).top_movers()


TOP_MOVERS_SQL = f"""
WITH {BARS_CTE}, {MOVERS_CTE}
SELECT (row_number() OVER (ORDER BY return_30d_pct DESC NULLS FIRST, ticker))::INT AS position, *
FROM movers QUALIFY position <= 10
"""


def sector_movers(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the top five gainers and top five losers in each sector by 30-day return."""
    tables = Tables(spark, data_dir)
    return movers.rank_sector_movers(
        movers.compute_movers(tables.recent_bars(today, MONTH_DAYS), tables.stocks())
    )


SECTOR_MOVERS_SQL = f"""
WITH {BARS_CTE}, {MOVERS_CTE}
SELECT sector, if(return_30d_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY sector, side ORDER BY abs(return_30d_pct) DESC, ticker))::INT AS position,
       ticker, return_30d_pct
FROM movers WHERE return_30d_pct <> 0 QUALIFY position <= 5
"""


def volume_anomalies(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find bars with volume more than two standard deviations above the stock's current 30-day mean."""
    tables = Tables(spark, data_dir)
    bars = tables.bars().filter(col("trade_date") <= today)
    return volume.find_anomalies(
        bars, tables.recent_bars(today, MONTH_DAYS), tables.stocks()
    )


VOLUME_ANOMALIES_SQL = f"""
WITH {BARS_CTE}, {BASELINES_CTE}
SELECT ticker, company_name, trade_date AS full_date, volume,
       {rounded_quotient("s", "n", 0)} AS avg_vol_30d, {Z_SCORE} AS z_score
FROM bars JOIN baselines USING (ticker) WHERE trade_date <= DATE '2026-06-30' AND {is_spike("volume")}
"""


def rolling_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all historical volume spikes, comparing each bar with the 30-day window ending on its trade date."""
    tables = Tables(spark, data_dir)
    return volume.find_rolling_anomalies(tables.bars(), tables.stocks())


ROLLING_VOLUME_ANOMALIES_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, trade_date, volume, {rounded_quotient("s", "n", 0)} AS avg_vol_30d, {Z_SCORE} AS z_score
FROM (SELECT *, {_ROLLING_MOMENTS_SQL} FROM bars) WHERE {is_spike("volume")}
"""


def anomaly_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-month forward returns after volume spikes with those after normal days, per sector."""
    tables = Tables(spark, data_dir)
    return volume.compute_returns_after_spikes(tables.bars(), tables.stocks())


ANOMALY_FORWARD_RETURNS_SQL = f"""
WITH {BARS_CTE}
SELECT sector, coalesce({is_spike("volume")}, false) AS is_anomaly, count(*) AS bars,
       count(*) FILTER (later > close) AS gains, avg((later - close) * 100 / close) AS mean_forward_pct
FROM (SELECT *, {_ROLLING_MOMENTS_SQL}, lead(close, 21) OVER ({TICKER_WINDOW}) AS later FROM bars WHERE close > 0)
WHERE later IS NOT NULL GROUP BY sector, is_anomaly
"""


def clipped_volume_baseline(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute a sigma-clipped 30-day volume baseline, iteratively removing spikes so they do not inflate it."""
    tables = Tables(spark, data_dir)
    return volume.compute_clipped_baselines(
        tables.recent_bars(today, MONTH_DAYS), tables.stocks()
    )


CLIPPED_VOLUME_BASELINE_SQL = f"""
WITH RECURSIVE {BARS_CTE}, passes AS (
    SELECT ticker, 0 AS rounds, volume, count(*) OVER (PARTITION BY ticker) AS total
    FROM bars WHERE {LAST_30_DAYS} AND volume IS NOT NULL
    UNION ALL
    SELECT ticker, rounds + 1, volume, total
    FROM (
        SELECT *, {is_spike("volume")} AS spike
        FROM (SELECT *, {volume_moments("OVER (PARTITION BY ticker)")} FROM passes)
    )
    QUALIFY NOT spike AND bool_or(spike) OVER (PARTITION BY ticker)
)
SELECT ticker, rounds, count(*) AS kept, total - count(*) AS removed, avg(volume) AS mean_volume,
       stddev_samp(volume) AS stddev_volume
FROM passes WHERE total >= 2 GROUP BY ticker, rounds, total QUALIFY rounds = max(rounds) OVER (PARTITION BY ticker)
"""


def stock_screener(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Screen active stocks on trend, 30-day return and volume spikes, and rank them by return."""
    tables = Tables(spark, data_dir)
    return screening.screen_stocks(tables.bars(), tables.stocks(), today)


STOCK_SCREENER_SQL = f"""
WITH {BARS_CTE}, {MOVERS_CTE}, {BASELINES_CTE}, trends AS (
    SELECT ticker, trend
    FROM {indicators("(SELECT * FROM bars WHERE is_active AND trade_date <= DATE '2026-06-30')", "ticker")}
    WHERE is_last
), spikes AS (
    SELECT ticker, count(*) FILTER ({is_spike("volume")}) AS anomaly_days
    FROM bars JOIN baselines USING (ticker) WHERE {LAST_30_DAYS} GROUP BY ticker
)
SELECT ticker, return_30d_pct,
       if(return_30d_pct IS NULL, NULL, rank() OVER (ORDER BY return_30d_pct DESC NULLS LAST)) AS return_rank,
       trend AS trend_vs_sma_50, anomaly_days,
       coalesce(return_30d_pct > 0 AND trend = 'above' AND anomaly_days > 0, false) AS selected
FROM movers JOIN trends USING (ticker) JOIN spikes USING (ticker)
"""


def stock_beta(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each stock's beta against the equal-weighted market over the trailing year."""
    tables = Tables(spark, data_dir)
    return screening.compute_betas(tables.bars(), tables.stocks(), today)


STOCK_BETA_SQL = f"""
WITH {BARS_CTE}, {RETURNS_CTE}
SELECT ticker, count(*) AS observations, if(max(m) > min(m), regr_slope(r, m), NULL) AS beta,
       if(max(m) > min(m) AND max(r) > min(r), corr(r, m), NULL) AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY trade_date) AS m FROM returns WHERE {LAST_365_DAYS})
GROUP BY ticker HAVING count(*) >= 21
"""
