"""Split adjustment of historical prices.

After a split, the exchange restates the previous close in post-split shares. A jump in the stored closes is therefore
classified as a split if the restated close jumped in the same direction and the bars are on consecutive trading days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    product,
    try_divide,
    when,
)

from closebell.functions.series import date_ordered_window
from closebell.operators.loading import deduplicate_deliveries
from closebell.operators.star import with_stock_attributes
from closebell.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Lower and upper bounds on the ratio of a close to the previous close. A ratio outside them is a price jump.
JUMP_RATIO_LIMITS = (0.8, 1.2)


def compute_split_adjusted_bars(
    bars: DataFrame, stocks: DataFrame, raw_bars: DataFrame
) -> DataFrame:
    """Return the bars with a positive close, adjusted for splits, with their adjustment ``factor`` and ``event``.

    ``event`` is 'split', 'unexplained' for any other jump, or null. The restated close is the first positive, finite
    ``prev_close`` delivered for the bar in ``raw_bars``.
    """
    positive_bars = bars.filter(col("close") > 0)
    valid_raw_bars = raw_bars.filter(
        (col("prev_close") > 0) & (col("prev_close") < float("inf"))
    )
    restated_closes = deduplicate_deliveries(valid_raw_bars, ["prev_close"]).join(
        stocks.select("ticker", "stock_id"), "ticker"
    )
    # One row per trading day regardless of the number of stocks, so the global window and broadcast are safe.
    trading_days = positive_bars.select("trade_date").distinct()
    trading_days = trading_days.withColumn(
        "last_session", lag("trade_date").over(Window.orderBy("trade_date"))
    )
    enriched_bars = (
        positive_bars.select(
            "stock_id",
            "trade_date",
            *(col(name).cast("double") for name in BAR_VALUE_COLUMNS),
        )
        .join(
            restated_closes.select("stock_id", "trade_date", "prev_close"),
            ["stock_id", "trade_date"],
            "left",
        )
        .join(broadcast(trading_days), "trade_date")
    )

    lagged_close = lag("close").over(date_ordered_window())
    direction = _jump_direction(col("close") / lagged_close)
    restatement_ratio = col("prev_close") / lagged_close
    is_split = (direction == _jump_direction(restatement_ratio)) & (
        lag("trade_date").over(date_ordered_window()) == col("last_session")
    )
    classified_bars = enriched_bars.withColumns(
        {
            "event": when(is_split, "split").when(direction.isNotNull(), "unexplained"),
            "ratio": when(is_split, restatement_ratio),
        }
    )
    later_bars_window = (
        Window.partitionBy("stock_id")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = col("factor")
    adjusted_bars = classified_bars.withColumn(
        "factor", coalesce(product("ratio").over(later_bars_window), lit(1.0))
    ).select(
        "stock_id",
        "trade_date",
        "event",
        factor,
        *((col(name) * factor).alias(f"adj_{name}") for name in PRICE_COLUMNS),
        try_divide("volume", factor).alias("adj_volume"),
    )
    return with_stock_attributes(adjusted_bars, stocks, "ticker")


def _jump_direction(ratio: Column) -> Column:
    """Return -1 if ``ratio`` is below the lower limit, 1 if it is above the upper limit, and null otherwise."""
    lower, upper = JUMP_RATIO_LIMITS
    return when(ratio < lower, -1).when(ratio > upper, 1)
