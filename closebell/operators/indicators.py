"""Technical indicators over closing prices.

A series is all rows with the same ``key``, ordered by date. Lengths are in bars, not days, and gaps are not
filled. All windows share the same partitioning and ordering, so any combination costs one shuffle and one sort.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    max_by,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from closebell.functions.exact import (
    TICKS_PER_UNIT,
    mean_price,
    percent_change,
    round_with_tolerance,
    to_ticks,
)
from closebell.functions.series import (
    date_ordered_window,
    moving_sum,
    cumulative_window,
    full_series_window,
)
from closebell.settings import (
    BARS_PER_YEAR,
    REPORT_SMA_LENGTHS,
    RETURN_LAGS,
    SMA_LENGTHS,
    TREND_SMA_LENGTH,
)


def annualize_volatility(daily_stddev: Column) -> Column:
    """Scale the standard deviation of daily returns to a trading year."""
    return daily_stddev * math.sqrt(BARS_PER_YEAR)


def classify_trend(close_ticks: Column, sma: Column) -> Column:
    """Return 'above' if the close is at least the rounded SMA, 'below' if it is lower, or null if the SMA is null."""
    close = close_ticks / TICKS_PER_UNIT
    return when(close >= sma, "above").when(close < sma, "below")


def get_close_series(bars: DataFrame) -> DataFrame:
    """Drop bars with a null close and add the close in ``ticks``. Series positions are assigned after this filter."""
    return bars.filter(col("close").isNotNull()).withColumn("ticks", to_ticks("close"))


def with_daily_return(bars: DataFrame, key: str = "stock_id") -> DataFrame:
    """Add ``daily_return``, the fractional change from the previous close; null if that close is missing or zero."""
    return get_close_series(bars).withColumn("daily_return", _daily_return(key))


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each stock's returns between consecutive positive closes, dated by the later close."""
    returns = with_daily_return(bars.filter(col("close") > 0))
    return returns.filter(col("daily_return").isNotNull()).select(
        "stock_id", "trade_date", "daily_return"
    )


def with_report_averages(
    bars: DataFrame, key: str = "stock_id", lengths: Sequence[int] = REPORT_SMA_LENGTHS
) -> DataFrame:
    """Add ``ma_<n>d``, the mean of the last n closes to two decimal places. Partial windows use the available closes."""
    with_sums = _with_moving_sums(get_close_series(bars), lengths, key)
    averages = (
        mean_price(col(f"sum_{n}"), least("position", lit(n)), 2).alias(f"ma_{n}d")
        for n in lengths
    )
    return with_sums.select(*bars.columns, *averages)


def with_trend(bars: DataFrame) -> DataFrame:
    """Add ``sma_50`` and the ``trend`` of each close relative to it."""
    sma = _moving_average(TREND_SMA_LENGTH)
    with_sums = _with_moving_sums(
        get_close_series(bars), [TREND_SMA_LENGTH], "stock_id"
    )
    return with_sums.select(
        *bars.columns,
        sma.alias("sma_50"),
        classify_trend(col("ticks"), sma).alias("trend"),
    )


def indicator_history(
    bars: DataFrame, lengths: Sequence[int] = SMA_LENGTHS
) -> DataFrame:
    """Compute all indicators for every bar, using only the closes up to and including that bar."""
    key, close_ticks = "stock_id", col("ticks")
    windowed = _with_moving_sums(get_close_series(bars), lengths, key).withColumns(
        {
            "daily_return": _daily_return(key),
            "peak": F.max(close_ticks).over(cumulative_window()),
            **{
                f"base_{lag}": F.lag(close_ticks, lag).over(date_ordered_window())
                for lag in RETURN_LAGS.values()
            },
        }
    )
    return windowed.select(
        key,
        "trade_date",
        "close",
        "daily_return",
        *(_moving_average(n).alias(f"sma_{n}") for n in lengths),
        *(
            percent_change(col(f"base_{lag}"), close_ticks).alias(name)
            for name, lag in RETURN_LAGS.items()
        ),
        _volatility_pct(stddev_samp("daily_return").over(cumulative_window())).alias(
            "annualized_volatility_pct"
        ),
        F.min(_drawdown_pct()).over(cumulative_window()).alias("max_drawdown_pct"),
    )


def technicals(
    bars: DataFrame, key: str = "stock_id", lengths: Sequence[int] = SMA_LENGTHS
) -> DataFrame:
    """Return one row per series that has a close, with all indicators as of its latest bar.

    Indicators with insufficient history are null. The trend is also null if ``lengths`` does not include 50.
    """
    close_ticks = col("ticks")
    bars_ago = col("age")
    windowed = get_close_series(bars).withColumns(
        {
            "age": count("*").over(full_series_window(key))
            - row_number().over(date_ordered_window(key)),
            "daily_return": _daily_return(key),
            "peak": F.max(close_ticks).over(cumulative_window(key)),
        }
    )

    def close_at_lag(offset: int) -> Column:
        return F.max(when(bars_ago == offset, close_ticks))

    def latest_sma(n: int) -> Column:
        return when(
            count("*") >= n,
            mean_price(F.sum(when(bars_ago < n, close_ticks)), lit(n), 4),
        )

    trend_sma = (
        latest_sma(TREND_SMA_LENGTH) if TREND_SMA_LENGTH in lengths else lit(None)
    )
    return windowed.groupBy(key).agg(
        F.max("trade_date").alias("as_of"),
        count("*").alias("data_points"),
        max_by("close", "trade_date").alias("latest_close"),
        *(latest_sma(n).alias(f"sma_{n}") for n in lengths),
        classify_trend(close_at_lag(0), trend_sma).alias("trend_vs_sma_50"),
        *(
            percent_change(close_at_lag(lag), close_at_lag(0)).alias(name)
            for name, lag in RETURN_LAGS.items()
        ),
        _volatility_pct(stddev_samp("daily_return")).alias("annualized_volatility_pct"),
        F.min(_drawdown_pct()).alias("max_drawdown_pct"),
    )


def compute_market_technicals(
    bars: DataFrame, stocks: DataFrame, lengths: Sequence[int] = SMA_LENGTHS
) -> DataFrame:
    """Compute :func:`technicals` for every ticker. Stocks without closes get 0 data points and null indicators."""
    joined = stocks.select("stock_id", "ticker").join(
        technicals(bars, lengths=lengths), "stock_id", "left"
    )
    return joined.drop("stock_id").fillna({"data_points": 0})


def _daily_return(key: str) -> Column:
    return try_divide("ticks", F.lag("ticks").over(date_ordered_window(key))) - 1


def _with_moving_sums(series: DataFrame, lengths: Sequence[int], key: str) -> DataFrame:
    sums = {f"sum_{n}": moving_sum("ticks", n, key) for n in lengths}
    return series.withColumns(
        {"position": row_number().over(date_ordered_window(key)), **sums}
    )


def _moving_average(n: int) -> Column:
    return when(col("position") >= n, mean_price(col(f"sum_{n}"), lit(n), 4))


def _volatility_pct(daily_stddev: Column) -> Column:
    return round_with_tolerance(annualize_volatility(daily_stddev) * 100)


def _drawdown_pct() -> Column:
    return when(col("peak") > 0, percent_change(col("peak"), col("ticks"))).otherwise(
        0.0
    )
