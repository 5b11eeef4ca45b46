"""Per-stock snapshot: latest quote, 52-week range, and 30-day volume and return, computed in one pass over the bars."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_sub,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    min_by,
    when,
)

from closebell.functions.exact import percent_change, rounded_quotient, to_ticks
from closebell.operators.ranking import get_top_rows
from closebell.operators.star import with_stock_attributes
from closebell.settings import MONTH_DAYS, YEAR_DAYS

STOCK_ATTRIBUTES = ("ticker", "company_name", "sector")


def compute_stock_measures(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute snapshot measures for each ``stock_id`` with a bar on or before ``as_of``. Supports streaming input."""
    trade_date = col("trade_date")
    in_month, in_year = (
        trade_date >= as_of - timedelta(days=days) for days in (MONTH_DAYS, YEAR_DAYS)
    )
    recent_volume = when(in_month, col("volume"))
    measures = (
        bars.filter(trade_date <= as_of)
        .groupBy("stock_id")
        .agg(
            F.max(trade_date).alias("latest_date"),
            *(
                max_by(name, trade_date).alias(f"latest_{name}")
                for name in ("close", "vwap", "volume")
            ),
            *_range_52w_aggs(in_year),
            rounded_quotient(F.sum(recent_volume), count(recent_volume)).alias(
                "avg_vol_30d"
            ),
            min_by("close", when(in_month, trade_date)).alias("close_30d_ago"),
        )
    )
    return _with_30d_return(measures)


def build_stock_snapshot(bars: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Build one snapshot row per stock. A measure is null if there are no bars in its window."""
    return join_measures_to_stocks(compute_stock_measures(bars, as_of), stocks)


def join_measures_to_stocks(measures: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left-join the measures onto each stock's attributes."""
    return (
        stocks.select("stock_id", *STOCK_ATTRIBUTES)
        .join(measures, "stock_id", "left")
        .drop("stock_id")
    )


def extract_latest_bars(measures: DataFrame) -> DataFrame:
    """Reconstruct each stock's latest bar from the ``latest_*`` measure columns."""
    latest_cols = (
        col(f"latest_{name}").alias(name) for name in ("close", "vwap", "volume")
    )
    return measures.select(
        "stock_id", col("latest_date").alias("trade_date"), *latest_cols
    )


def get_top_performers(snapshot: DataFrame, limit: int = 5) -> DataFrame:
    """Return the stocks with the highest 30-day returns, nulls last."""
    returns = snapshot.select("ticker", "return_30d_pct")
    return get_top_rows(
        returns, [desc_nulls_last("return_30d_pct"), asc("ticker")], limit
    )


def get_month_ends(end_date: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates on or before ``end_date``, oldest first."""
    month_ends = [(end_date + timedelta(days=1)).replace(day=1) - timedelta(days=1)]
    while len(month_ends) < months:
        month_ends.append(month_ends[-1].replace(day=1) - timedelta(days=1))
    return sorted(month_ends[:months])


def build_snapshot_history(
    bars: DataFrame, stocks: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time snapshots as of each of ``dates``, for the stocks that had a bar by then.

    Bars are pre-aggregated into date segments, split at every lookback window boundary. Each segment is then either
    fully inside or fully outside any window, and there are far fewer segments than bars to explode per date.
    """
    trade_date = col("trade_date")
    cutoffs = sorted(
        {
            as_of + timedelta(days=offset)
            for as_of in dates
            for offset in (1, -MONTH_DAYS, -YEAR_DAYS)
        }
    )
    segments = (
        bars.filter(trade_date <= max(dates))
        .repartition("stock_id")
        .groupBy("stock_id", _bisect_cutoffs(trade_date, cutoffs).alias("stretch"))
        .agg(
            F.max(trade_date).alias("trade_date"),
            min_by("close", trade_date).alias("first_close"),
            max_by("close", trade_date).alias("last_close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
            count("volume").alias("volumes"),
        )
    )
    in_month, in_year = (
        trade_date >= date_sub("as_of", days) for days in (MONTH_DAYS, YEAR_DAYS)
    )
    recent_volume_sum, recent_volume_count = (
        F.sum(when(in_month, col(name))) for name in ("volume", "volumes")
    )
    measures = (
        segments.withColumn("as_of", explode(lit(sorted(set(dates)))))
        .filter(trade_date <= col("as_of"))
        .groupBy("stock_id", "as_of")
        .agg(
            F.max(trade_date).alias("latest_date"),
            max_by("last_close", trade_date).alias("latest_close"),
            *_range_52w_aggs(in_year),
            rounded_quotient(recent_volume_sum, recent_volume_count).alias(
                "avg_vol_30d"
            ),
            min_by("first_close", when(in_month, trade_date)).alias("close_30d_ago"),
        )
    )
    history = with_stock_attributes(_with_30d_return(measures), stocks, "ticker")
    return history.select("as_of", *history.drop("as_of").columns)


def _range_52w_aggs(in_year: Column) -> list[Column]:
    high, low = (when(in_year, col(name)) for name in ("high", "low"))
    return [F.max(high).alias("high_52w"), F.min(low).alias("low_52w")]


def _with_30d_return(measures: DataFrame) -> DataFrame:
    return_pct = percent_change(to_ticks("close_30d_ago"), to_ticks("latest_close"))
    return measures.withColumn("return_30d_pct", return_pct).drop("close_30d_ago")


def _bisect_cutoffs(
    trade_date: Column, cutoffs: Sequence[date], offset: int = 0
) -> Column:
    """Count the sorted ``cutoffs`` on or before ``trade_date``, using a binary search expression."""
    if not cutoffs:
        return lit(offset)
    mid = len(cutoffs) // 2
    left_branch = _bisect_cutoffs(trade_date, cutoffs[:mid], offset)
    return when(trade_date < cutoffs[mid], left_branch).otherwise(
        _bisect_cutoffs(trade_date, cutoffs[mid + 1 :], offset + mid + 1)
    )
