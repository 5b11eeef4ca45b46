"""Event detection and rollups over each stock's price history. Each operator shuffles the bars once, by stock."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from closebell.functions.exact import percent_change, to_ticks
from closebell.functions.series import (
    date_ordered_window,
    cumulative_window,
    full_series_window,
)
from closebell.operators.indicators import with_trend
from closebell.settings import YEAR_DAYS

PERIOD_GRAINS = ("week", "month", "quarter")


def trend_changes(bars: DataFrame) -> DataFrame:
    """Return the bars where the close crosses its 50-bar moving average, with the new trend's duration in bars."""
    trends = with_trend(bars).withColumns(
        {
            "previous_trend": lag("trend").over(date_ordered_window()),
            "bars_left": count("*").over(full_series_window())
            - row_number().over(date_ordered_window())
            + 1,
        }
    )
    duration = col("bars_left") - lead("bars_left", 1, 0).over(date_ordered_window())
    crossovers = trends.filter(col("trend") != col("previous_trend"))
    return crossovers.select(
        "stock_id",
        "trade_date",
        "trend",
        "close",
        "sma_50",
        duration.alias("bars_held"),
    )


def drawdown_episodes(bars: DataFrame) -> DataFrame:
    """Return each run of positive closes below the running peak, with its peak, trough, duration and recovery date."""
    trade_date = col("trade_date")
    close = col("close")
    with_peaks = (
        bars.filter(close > 0)
        .withColumns(
            {
                "peak_close": F.max(close).over(cumulative_window()),
                "next_date": lead(trade_date).over(date_ordered_window()),
            }
        )
        .withColumn(
            "peak_date",
            F.max(when(close == col("peak_close"), trade_date)).over(
                cumulative_window()
            ),
        )
    )
    episodes = (
        with_peaks.filter(close < col("peak_close"))
        .groupBy("stock_id", "peak_date", "peak_close")
        .agg(
            min_by(trade_date, struct(close, trade_date)).alias("trough_date"),
            F.min(close).alias("trough_close"),
            max_by("next_date", trade_date).alias("recovery_date"),
            count("*").alias("bars_under"),
        )
    )
    return episodes.withColumn(
        "drawdown_pct", percent_change(to_ticks("peak_close"), to_ticks("trough_close"))
    )


def range_breakouts(bars: DataFrame, days: int = YEAR_DAYS) -> DataFrame:
    """Return the bars whose high or low is strictly outside the range of the preceding ``days`` calendar days.

    A sliding window frame would rescan a year of bars for every row. Instead, dates are split into blocks of
    ``days``, so each lookback is a suffix of the previous block plus a prefix of the current one, and both need
    only a running min/max (the van Herk/Gil-Werman algorithm). This requires copying each bar into the next block.
    """
    epoch_day = unix_date("trade_date")
    block_bars = bars.select("stock_id", "trade_date", "high", "low").repartition(
        "stock_id"
    )
    block_bars = block_bars.withColumn("lent", explode(lit([False, True]))).withColumns(
        {
            "block": floor(epoch_day / days) + col("lent").cast("int"),
            "phase": pmod(epoch_day, lit(days)),
        }
    )
    is_copy = col("lent")
    block_window = Window.partitionBy("stock_id", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("phase"), desc("lent"))
    prefix_window = block_window.orderBy("phase")
    suffix_extremes = {
        "prior_high": F.max(when(is_copy, col("high"))).over(suffix_window),
        "prior_low": F.min(when(is_copy, col("low"))).over(suffix_window),
    }
    lookback_extremes = {
        "prior_high": greatest("prior_high", F.max("high").over(prefix_window)),
        "prior_low": least("prior_low", F.min("low").over(prefix_window)),
    }
    with_extremes = (
        block_bars.withColumns(suffix_extremes)
        .filter(~is_copy)
        .withColumns(lookback_extremes)
    )

    def build_candidate(side: str, is_breakout: Column) -> Column:
        price = col(side).alias("price")
        prior_extreme = col(f"prior_{side}").alias("prior_extreme")
        return struct(
            lit(side).alias("side"), price, prior_extreme, is_breakout.alias("broke")
        )

    candidates = array(
        build_candidate("high", col("high") > col("prior_high")),
        build_candidate("low", col("low") < col("prior_low")),
    )
    return (
        with_extremes.select("stock_id", "trade_date", inline(candidates))
        .filter("broke")
        .drop("broke")
    )


def period_bars(bars: DataFrame) -> DataFrame:
    """Roll up daily bars to weekly (starting Monday), monthly and quarterly bars."""
    trade_date = col("trade_date")
    periods = (
        struct(
            lit(grain).alias("grain"), trunc(trade_date, grain).alias("period_start")
        )
        for grain in PERIOD_GRAINS
    )
    turnover = F.sum(col("vwap").cast("double") * col("volume"))
    volume_with_vwap = F.sum(when(col("vwap").isNotNull(), col("volume")))
    return (
        bars.repartition("stock_id")
        .select("*", inline(array(*periods)))
        .groupBy("stock_id", "grain", "period_start")
        .agg(
            min_by("open", trade_date).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", trade_date).alias("close"),
            try_divide(turnover, volume_with_vwap).alias("vwap"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def find_series_gaps(bars: DataFrame) -> DataFrame:
    """Return the gaps between a stock's consecutive bars during which other stocks traded."""
    # There is at most one row per calendar day, so an unpartitioned window and a broadcast are both safe.
    date_window = Window.orderBy("trade_date")
    trading_days = (
        bars.select("trade_date")
        .distinct()
        .select(
            "trade_date",
            row_number().over(date_window).alias("day_number"),
            lag("trade_date").over(date_window).alias("day_before"),
            lead("trade_date").over(date_window).alias("day_after"),
        )
    )
    indexed_bars = (
        bars.select("stock_id", "trade_date")
        .repartition("stock_id")
        .join(broadcast(trading_days), "trade_date")
    )
    gaps = indexed_bars.select(
        "stock_id",
        lag("day_after").over(date_ordered_window()).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_number") - lag("day_number").over(date_ordered_window()) - 1)
        .cast("long")
        .alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)
