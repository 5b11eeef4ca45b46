"""Queries that fit models to the stored bars and return their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.models import comovement, forecasts
from closebell.models.return_series import ReturnSeries, build_return_series
from closebell.models.risk_profiles import cluster_by_risk
from closebell.models.sector_inference import infer_sectors
from closebell.models.suspect_bars import score_bars
from closebell.queries.common import TODAY
from closebell.queries.sql_parts import BARS_CTE, LAST_365_DAYS, RETURNS_CTE
from closebell.settings import TECHNICALS_DAYS
from closebell.sources.warehouse import Tables


def correlated_pairs(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find stock pairs, across all sectors, whose daily returns over the last year have a correlation of 0.8 or more."""
    return comovement.find_correlated_pairs(_load_return_series(spark, data_dir, today))


def comovement_groups(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find connected components within each sector, linking stocks whose return correlation is 0.7 or more."""
    return comovement.find_comovement_groups(
        _load_return_series(spark, data_dir, today)
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {BARS_CTE}, {RETURNS_CTE}, recent AS (SELECT * FROM returns WHERE {LAST_365_DAYS}), series AS (
    SELECT ticker, listed.sector, trade_date, coalesce(recent.r, 0) AS x
    FROM (
        SELECT ticker, sector, unnest((SELECT list(DISTINCT trade_date) FROM recent)) AS trade_date
        FROM (SELECT ticker, sector FROM recent GROUP BY ticker, sector HAVING count(*) >= 120)
    ) listed LEFT JOIN recent USING (ticker, trade_date)
    QUALIFY min(x) OVER (PARTITION BY ticker) < max(x) OVER (PARTITION BY ticker)
), links AS (
    SELECT a.ticker AS near, b.ticker AS far
    FROM series a JOIN series b ON a.trade_date = b.trade_date AND a.sector IS NOT DISTINCT FROM b.sector
    GROUP BY near, far HAVING corr(a.x, b.x) >= 0.7
), reached AS (
    SELECT near AS ticker, far AS member FROM links
    UNION
    SELECT ticker, far FROM reached JOIN links ON near = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
"""


def market_factor(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute each stock's exposure to the dominant market factor."""
    return comovement.compute_market_factor(_load_return_series(spark, data_dir, today))


def sector_inference(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Predict each stock's sector from its returns with its own label held out, and include the stored sector."""
    return infer_sectors(_load_return_series(spark, data_dir, today))


def stock_risk_clusters(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster stocks into five risk profiles by volatility, drawdown and six-month return."""
    tables = Tables(spark, data_dir)
    return cluster_by_risk(tables.recent_bars(today, TECHNICALS_DAYS), tables.stocks())


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 4, 1)
) -> DataFrame:
    """Forecast daily log volume from ``first_day`` onward, using a model trained on earlier data."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_volume(tables.bars(), tables.stocks(), first_day).rows


def volatility_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 1)
) -> DataFrame:
    """Forecast volatility over the next 21 bars from ``first_day`` onward, using a model trained on earlier data."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_volatility(tables.bars(), tables.stocks(), first_day).rows


def suspect_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its reason for each stored bar that passes the four validation rules."""
    tables = Tables(spark, data_dir)
    return score_bars(tables.bars(), tables.stocks())


def _load_return_series(
    spark: SparkSession, data_dir: str, today: date
) -> ReturnSeries:
    tables = Tables(spark, data_dir)
    return build_return_series(tables.bars(), tables.stocks(), today)
