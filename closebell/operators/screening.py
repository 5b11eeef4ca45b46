"""Stock screening and betas, which compare each stock with the overall market."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from closebell.functions.dates import in_trailing_days
from closebell.functions.exact import percent_change, to_ticks
from closebell.functions.moments import Moments, is_spike
from closebell.functions.series import full_series_window
from closebell.operators.indicators import compute_daily_returns, with_trend
from closebell.operators.joins import join_skewed
from closebell.operators.ranking import with_preceding_weight_sum
from closebell.operators.star import with_stock_attributes
from closebell.settings import MONTH_DAYS, YEAR_DAYS
from closebell.sources.scratch import materialize

MIN_BETA_RETURNS = 21

# Floating-point tolerance: mathematically equal mean returns can differ by this much as doubles.
_RETURN_EPSILON = 1e-14


def screen_stocks(bars: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Compute the return, rank, trend and volume spike count of each active stock traded in the last 30 days.

    A stock is ``selected`` if it has a positive return, closes at or above its 50-bar SMA and had a volume spike.
    """
    signals = materialize(
        with_stock_attributes(
            _compute_signals(bars, as_of), stocks.filter("is_active"), "ticker"
        ),
        "signals",
    )
    return_pct = col("return_30d_pct")
    return_counts = signals.filter(return_pct.isNotNull()).groupBy(return_pct).count()
    cumulative_counts = with_preceding_weight_sum(
        return_counts, [return_pct.desc()], col("count")
    )
    ranks = cumulative_counts.select(
        return_pct, (col("weight_before") + 1).alias("return_rank")
    )
    is_selected = (
        (return_pct > 0)
        & (col("trend_vs_sma_50") == "above")
        & (col("anomaly_days") > 0)
    )
    return join_skewed(
        signals, ranks, ["return_30d_pct"], "left", spread_by="ticker"
    ).select(
        "ticker",
        return_pct,
        "return_rank",
        "trend_vs_sma_50",
        "anomaly_days",
        coalesce(is_selected, lit(False)).alias("selected"),
    )


def compute_betas(
    bars: DataFrame, stocks: DataFrame, as_of: date, min_returns: int = MIN_BETA_RETURNS
) -> DataFrame:
    """Compute each stock's beta and correlation against the equal-weighted market return over the trailing year."""
    returns = compute_daily_returns(bars.filter(col("trade_date") <= as_of)).filter(
        in_trailing_days(as_of, YEAR_DAYS)
    )
    # Small enough to broadcast: one row per trading day of the year.
    market_returns = broadcast(
        returns.groupBy("trade_date").agg(avg("daily_return").alias("market_return"))
    )
    stock_return = col("daily_return")
    market_return = col("market_return")
    stock_varies, market_varies = (
        F.max(column) - F.min(column) > _RETURN_EPSILON
        for column in (stock_return, market_return)
    )
    covariance = covar_pop(stock_return, market_return)
    correlation = try_divide(
        covariance, sqrt(var_pop(stock_return) * var_pop(market_return))
    )
    betas = (
        returns.join(market_returns, "trade_date")
        .groupBy("stock_id")
        .agg(
            count("*").alias("observations"),
            when(market_varies, try_divide(covariance, var_pop(market_return))).alias(
                "beta"
            ),
            when(market_varies & stock_varies, correlation).alias("correlation"),
        )
    )
    return with_stock_attributes(
        betas.filter(col("observations") >= min_returns), stocks, "ticker"
    )


def _compute_signals(bars: DataFrame, as_of: date) -> DataFrame:
    trade_date = col("trade_date")
    volume = col("volume")
    recent_bars = with_trend(bars.filter(trade_date <= as_of)).filter(
        in_trailing_days(as_of, MONTH_DAYS)
    )
    moments = Moments(*(agg.over(full_series_window()) for agg in Moments.of(volume)))
    is_above_sma = max_by(col("trend") == "above", trade_date)
    return (
        recent_bars.withColumn("moments", moments.pack())
        .groupBy("stock_id")
        .agg(
            percent_change(
                min_by(to_ticks("close"), trade_date),
                max_by(to_ticks("close"), trade_date),
            ).alias("return_30d_pct"),
            when(is_above_sma, "above")
            .when(~is_above_sma, "below")
            .alias("trend_vs_sma_50"),
            count_if(is_spike(volume, Moments.unpack(col("moments")).baseline())).alias(
                "anomaly_days"
            ),
        )
    )
