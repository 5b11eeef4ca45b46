"""Price returns over a time window and top mover rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_first,
    max_by,
    min_by,
    row_number,
    when,
)

from closebell.functions.exact import percent_change, to_ticks
from closebell.operators.ranking import get_top_rows
from closebell.operators.star import with_stock_attributes


def compute_movers(recent_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each stock's return from its first to its last close in ``recent_bars``; null if the first is zero."""
    first_last_closes = recent_bars.groupBy("stock_id").agg(
        min_by("close", "trade_date").alias("close_30d_ago"),
        max_by("close", "trade_date").alias("close_today"),
    )
    returns = first_last_closes.withColumn(
        "return_30d_pct",
        percent_change(to_ticks("close_30d_ago"), to_ticks("close_today")),
    )
    return with_stock_attributes(returns, stocks, "ticker", "company_name", "sector")


def top_movers(movers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the movers with the highest returns. Null returns sort first so that they are not overlooked."""
    return get_top_rows(
        movers, [desc_nulls_first("return_30d_pct"), asc("ticker")], limit
    )


def rank_sector_movers(movers: DataFrame, limit: int = 5) -> DataFrame:
    """Rank the top gainers and losers in each sector.

    Spark also applies the row number limit before the shuffle, so no single task receives all of a large sector.
    """
    return_pct = col("return_30d_pct")
    rank_window = Window.partitionBy("sector", "side").orderBy(
        F.abs(return_pct).desc(), "ticker"
    )
    return (
        movers.filter(return_pct != 0)
        .withColumn("side", when(return_pct > 0, "gainer").otherwise("loser"))
        .select(
            "sector",
            "side",
            row_number().over(rank_window).alias("position"),
            "ticker",
            return_pct,
        )
        .filter(col("position") <= limit)
    )
