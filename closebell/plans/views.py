"""SQL views that expose the analytics under stable names, decoupling consumers from the physical table layout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell.operators import sectors, volume
from closebell.operators.movers import compute_movers
from closebell.operators.star import join_calendar, with_stock_attributes
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS, SNAPSHOT_TABLE
from closebell.settings import MONTH_DAYS, REPORT_SMA_LENGTHS
from closebell.sources.warehouse import Warehouse

_MOVING_AVERAGES_SQL = ", ".join(
    f"double(round(avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS {n - 1} PRECEDING), 2)) AS ma_{n}d"
    for n in REPORT_SMA_LENGTHS
)

# The second UNION ALL branch never returns rows. It exists only to raise an error for an unknown ticker.
_TICKER_REPORT_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION fn_ticker_report(symbol STRING, from_date DATE, to_date DATE)
RETURNS TABLE
RETURN
    SELECT trade_date, {", ".join(BAR_VALUE_COLUMNS)}, {_MOVING_AVERAGES_SQL}
    FROM vw_bars
    WHERE ticker = symbol AND trade_date BETWEEN from_date AND to_date
    UNION ALL
    SELECT NULL{", NULL" * (len(BAR_VALUE_COLUMNS) + len(REPORT_SMA_LENGTHS))}
    FROM (SELECT count(*) AS matches FROM vw_stocks WHERE ticker = symbol)
    WHERE if(matches > 0, false, raise_error(concat('unknown ticker: ', symbol)))
    ORDER BY trade_date
"""

_SECTOR_OVERVIEW_SQL = """
WITH anomalies AS (SELECT ticker, count(*) AS days FROM vw_volume_anomalies GROUP BY ticker)
SELECT sector, sum(stocks) AS stocks, sum(gainers) AS gainers, sum(anomaly_days) AS anomaly_days, sum(weeks) AS weeks
FROM (
    SELECT sector, count(*), 0, coalesce(sum(days), 0), 0
    FROM mv_stock_snapshot LEFT JOIN anomalies USING (ticker) GROUP BY sector
    UNION ALL
    SELECT sector, 0, count(*), 0, 0 FROM vw_top_movers_30d WHERE return_30d_pct > 0 GROUP BY sector
    UNION ALL
    SELECT sector, 0, 0, 0, count(*) FROM vw_sector_weekly_performance GROUP BY sector
) AS counted(sector, stocks, gainers, anomaly_days, weeks)
GROUP BY sector
"""


def publish_views(warehouse: Warehouse, today: date) -> None:
    """Register the temporary views and ``fn_ticker_report`` in the Spark session.

    The views are pinned to the current table versions, so call this again after each load. It is idempotent.
    """
    bars = warehouse.bars()
    stocks = warehouse.stocks()
    recent_bars = warehouse.recent_bars(today, MONTH_DAYS)
    views = {
        "vw_stocks": stocks.drop("stock_id"),
        "vw_bars": _read_denormalized_bars(warehouse),
        "vw_sector_weekly_performance": sectors.sort_weekly_performance(
            sectors.compute_weekly_performance(bars, stocks)
        ),
        "vw_top_movers_30d": compute_movers(recent_bars, stocks).orderBy("ticker"),
        "vw_volume_anomalies": volume.find_anomalies(
            bars.filter(col("trade_date") <= today), recent_bars, stocks
        ),
        SNAPSHOT_TABLE: warehouse.read(SNAPSHOT_TABLE),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    warehouse.spark.sql(_TICKER_REPORT_FUNCTION_SQL)


def query_sector_overview(spark: SparkSession) -> DataFrame:
    """Count stocks, 30-day gainers, anomaly days and trading weeks per sector, using only the published views."""
    return spark.sql(_SECTOR_OVERVIEW_SQL)


def _read_denormalized_bars(warehouse: Warehouse) -> DataFrame:
    """Return all bars with their ticker and trade date.

    Loads store both columns alongside the surrogate keys, so filters on them are pushed down to the scan and skip
    other months and stocks. Only externally imported bars need the dimension joins.
    """
    facts = warehouse.table("fact_prices").read_for_lookup()
    imported_bars = join_calendar(
        facts.filter(col("ticker").isNull()).drop(*BAR_KEY), warehouse.calendar()
    )
    enriched_bars = with_stock_attributes(
        imported_bars, warehouse.stocks(), "ticker"
    ).select(*BAR_KEY, *BAR_VALUE_COLUMNS)
    return (
        facts.filter(col("ticker").isNotNull())
        .select(*enriched_bars.columns)
        .union(enriched_bars)
    )
