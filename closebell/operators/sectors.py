"""Sector-level performance metrics.

Sector is a skewed key, since one sector can hold much of the market. Bars are therefore pre-aggregated per stock,
and only sums and counts, which Spark combines map-side before each shuffle, are grouped by sector.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    format_string,
    get,
    grouping_id,
    lag,
    lit,
    nullifzero,
    percentile_approx,
    product,
    raise_error,
    struct,
    trunc,
    try_divide,
    when,
)

from closebell.functions.exact import terms_to_decimal, long_division, to_ticks
from closebell.functions.series import date_ordered_window, cumulative_window
from closebell.operators.indicators import compute_daily_returns, with_trend
from closebell.operators.star import with_stock_attributes
from closebell.schemas import PRICE

WEEK_KEYS = ("year", "week_number")

# Grains of the calendar rollup, finest first.
ROLLUP_GRAINS = ("month", "quarter", "year", "sector", "market")

# Columns holding a bar's percent return as long-division terms. Each is summed separately as a 64-bit integer.
RETURN_TERMS = ("return_pct", "return_places_6", "return_places_12", "return_places_18")


def with_intraday_return(bars: DataFrame) -> DataFrame:
    """Add each stored bar's open-to-close return as ``RETURN_TERMS``; null if the open is null or zero."""
    return _with_intraday_return(bars, to_ticks("open"), to_ticks("close"))


def with_delivered_return(bars: DataFrame) -> DataFrame:
    """Add the open-to-close return for raw feed prices, after rounding them to the storage scale.

    Prices that overflow the storage type fall back to double division, with the whole return in the first term.
    Raises an error if that return is undefined or exceeds 10^17 percent.
    """
    price_cols = ("open", "close")
    open_price, close_price = (F.round(name, PRICE.scale) for name in price_cols)
    approx_return = try_divide((close_price - open_price) * 100, open_price)
    overflow_error = raise_error(
        format_string("the return from %s to %s cannot be averaged", *price_cols)
    )
    fallback_return = when(
        approx_return.isNotNull(),
        coalesce(approx_return.try_cast("decimal(34,17)"), overflow_error),
    )
    exact_returns = _with_intraday_return(
        bars, *(to_ticks(col(name).try_cast(PRICE)) for name in price_cols)
    )
    return exact_returns.withColumn(
        "return_pct", coalesce("return_pct", fallback_return)
    )


def _with_intraday_return(
    bars: DataFrame, open_ticks: Column, close_ticks: Column
) -> DataFrame:
    with_ticks = bars.withColumns(
        {"open_ticks": nullifzero(open_ticks), "close_ticks": close_ticks}
    )
    terms = long_division(
        (col("close_ticks") - col("open_ticks")) * 100,
        col("open_ticks"),
        len(RETURN_TERMS),
    )
    return with_ticks.withColumns(dict(zip(RETURN_TERMS, terms, strict=True)))


def partial_performance_aggs() -> list[Column]:
    """Return additive partial aggregates over bars with ``RETURN_TERMS``, for :func:`final_performance_aggs`."""
    return [
        *(F.sum(name).alias(name) for name in (*RETURN_TERMS, "volume")),
        count("return_pct").alias("returns"),
    ]


def final_performance_aggs() -> list[Column]:
    """Return aggregates that merge :func:`partial_performance_aggs` into mean intraday return and total volume.

    Each return is truncated only beyond 18 decimal places, so the error of the mean does not grow with the number of
    bars. Rounding to 16 places first restores exact ties before the final rounding.
    """
    total = terms_to_decimal(
        F.sum(col("return_pct").cast("decimal(38,17)")),
        [F.sum(name) for name in RETURN_TERMS[1:]],
    )
    mean = F.round(try_divide(total, F.sum("returns")), 16)
    return [
        F.round(mean, 2).cast("double").alias("avg_daily_return_pct"),
        F.sum("volume").alias("total_volume"),
    ]


def compute_weekly_performance(
    bars: DataFrame,
    stocks: DataFrame,
    with_return: Callable[[DataFrame], DataFrame] = with_intraday_return,
) -> DataFrame:
    """Compute mean open-to-close return, total volume and traded stock count per sector and week, unsorted."""
    stock_weeks = (
        with_return(bars)
        .groupBy("stock_id", *WEEK_KEYS)
        .agg(*partial_performance_aggs())
    )
    sector_weeks = with_stock_attributes(stock_weeks, stocks, "sector").groupBy(
        "sector", *WEEK_KEYS
    )
    return sector_weeks.agg(
        *final_performance_aggs(), count("*").alias("stocks_in_sector")
    )


def sort_weekly_performance(weekly: DataFrame) -> DataFrame:
    """Sort weekly performance for reporting: latest week first, then by sector."""
    return weekly.orderBy(*(desc_nulls_first(name) for name in WEEK_KEYS), "sector")


def compute_calendar_rollup(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Roll up sector performance by month, quarter and year, with sector subtotals and a market total.

    Each stock is counted only in its first month of each period, which avoids a distinct count.
    """
    periods = ("year", "quarter", "month")
    partial_aggs = *partial_performance_aggs(), count("*").alias("bars")
    stock_months = (
        with_intraday_return(bars).groupBy("stock_id", *periods).agg(*partial_aggs)
    )
    stock_window = Window.partitionBy("stock_id").orderBy(*periods)

    def count_stocks(*period_cols: str) -> Column:
        is_same_period = col("previous").isNotNull()
        for name in period_cols:
            is_same_period &= col("previous")[name].eqNullSafe(col("current")[name])
        return count_if(~is_same_period)

    lagged = stock_months.withColumn("current", struct(*periods)).withColumn(
        "previous", lag("current").over(stock_window)
    )
    rollup_level = bit_count(grouping_id())
    stock_counts = array(
        count("*"),
        count_stocks("year", "quarter"),
        count_stocks("year"),
        count_stocks(),
        count_stocks(),
    )
    rollup = (
        with_stock_attributes(lagged, stocks, "sector")
        .rollup("sector", *periods)
        .agg(
            get(lit(list(ROLLUP_GRAINS)), rollup_level).alias("grain"),
            F.sum("bars").alias("bars"),
            get(stock_counts, rollup_level).alias("stocks"),
            *final_performance_aggs(),
        )
    )
    return rollup.select(
        "grain",
        "sector",
        *periods,
        "bars",
        "stocks",
        "avg_daily_return_pct",
        "total_volume",
    )


def compute_market_breadth(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count advancers, decliners, unchanged stocks and closes at or above the 50-bar SMA, per day and sector."""
    lagged = with_trend(bars).withColumn(
        "previous", lag("close").over(date_ordered_window())
    )
    close = col("close")
    prev_close = col("previous")
    return (
        with_stock_attributes(lagged, stocks, "sector")
        .groupBy("trade_date", "sector")
        .agg(
            count("*").alias("stocks"),
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(close == prev_close).alias("unchanged"),
            count("trend").alias("with_sma_50"),
            count_if(col("trend") == "above").alias("above_sma_50"),
        )
    )


def compute_equal_weighted_index(
    bars: DataFrame, stocks: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compound each sector's mean daily return. Each window partition has one row per day, regardless of sector size."""
    sector_returns = (
        with_stock_attributes(compute_daily_returns(bars), stocks, "sector")
        .groupBy("sector", "trade_date")
        .agg(count("*").alias("stocks"), avg("daily_return").alias("mean_return"))
    )
    return sector_returns.withColumn(
        "index_level",
        product(col("mean_return") + 1).over(cumulative_window("sector")) * base_level,
    )


def compute_volume_percentiles(
    bars: DataFrame, stocks: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the p50, p90 and p99 of daily volume per sector and month, using mergeable quantile sketches.

    Each result is an actual volume from the group, with a rank error of at most ``rank_error`` times the group size.
    """
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "volume", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        with_stock_attributes(bars.filter(col("volume").isNotNull()), stocks, "sector")
        .groupBy("sector", trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("bars"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )
