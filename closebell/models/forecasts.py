"""Forecast volume and volatility with linear models over trailing windows, trained only on an earlier period.

One model is shared by all stocks. It is fitted in a single pass over the training rows, and applied as a
plain column expression.
"""

import logging
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    row_number,
    sqrt,
)

from closebell.functions.series import (
    date_ordered_window,
    moving_sum,
    cumulative_window,
)
from closebell.operators.indicators import annualize_volatility, compute_daily_returns
from closebell.operators.star import with_stock_attributes
from closebell.sources.scratch import materialize

log = logging.getLogger(__name__)

VOLUME_HISTORY = 30
VOLATILITY_HORIZON = 21
VOLATILITY_HISTORY = 63

# Returns above this magnitude are usually unadjusted splits and do not predict future volatility.
_MOVE_CLIP_THRESHOLD = 0.15


class Forecast(NamedTuple):
    """Held-out rows with their predictions, and the held-out errors of the model and each baseline."""

    rows: DataFrame
    errors: dict[str, float | None]


def fit_linear(
    training: DataFrame, target: Column, prior: Mapping[str, float]
) -> Column:
    """Regress ``target`` on the columns named in ``prior`` plus an intercept, and return the prediction expression.

    A ridge penalty equivalent to one row shrinks the least-squares weights toward ``prior``. It is negligible with
    enough data, and keeps the fit well defined when the training set is small, empty or collinear.
    """
    terms = [lit(1.0), *map(col, prior)]
    sums = array(
        *(array(*(F.sum(left * right) for right in [*terms, target])) for left in terms)
    )
    moments = np.nan_to_num(
        np.array(training.agg(sums.alias("sums")).first()[0], dtype=float)
    )
    weights = np.linalg.solve(
        moments[:, :-1] + np.eye(len(terms)), moments[:, -1] + [0.0, *prior.values()]
    )
    return sum(
        term * float(weight) for term, weight in zip(terms, weights, strict=True)
    )


def forecast_volume(bars: DataFrame, stocks: DataFrame, test_start: date) -> Forecast:
    """Predict log volume for each positive-volume bar from ``test_start`` on, using only the stock's earlier volumes.

    Errors are reported as RMSE. The baselines are the previous value and the mean of the previous 30 values.
    """
    log_volume, previous, mean_30, day = (
        col(name) for name in ("log_volume", "previous", "mean_30", "trade_date")
    )
    features = (
        bars.filter(col("volume") > 0)
        .select("stock_id", day, F.log("volume").alias("log_volume"))
        .withColumns(
            {
                "previous": lag(log_volume).over(date_ordered_window()),
                "earlier": row_number().over(date_ordered_window()) - 1,
            }
        )
        .withColumns(
            {
                "second_last": lag(previous).over(date_ordered_window()),
                "mean_5": moving_sum(previous, 5) / 5,
                "mean_30": moving_sum(previous, VOLUME_HISTORY) / VOLUME_HISTORY,
                "mean_all": avg(previous).over(cumulative_window()),
            }
        )
        .filter(col("earlier") >= VOLUME_HISTORY)
        .withColumns(
            {
                f"{name}_gap": col(name) - mean_30
                for name in ("previous", "second_last", "mean_5", "mean_all")
            }
        )
        # One-day spikes decay faster than normal increases, so the excess above one log unit is a separate feature.
        .withColumn("spike", greatest(col("previous_gap") - 1, lit(0.0)))
    )
    prior = {
        "previous_gap": 0.25,
        "second_last_gap": 0.0,
        "mean_5_gap": 0.25,
        "mean_all_gap": 0.0,
        "spike": 0.0,
    }
    predicted = (
        mean_30
        + fit_linear(features.filter(day < test_start), log_volume - mean_30, prior)
    ).alias("predicted")
    held_out = features.filter(day >= test_start).select(
        "stock_id", day, log_volume, predicted, previous, mean_30
    )
    errors = {
        name: sqrt(avg((col(name) - log_volume) ** 2))
        for name in ("predicted", "previous", "mean_30")
    }
    forecast = _evaluate(
        with_stock_attributes(held_out, stocks, "ticker"), errors, "volume"
    )
    return forecast._replace(rows=forecast.rows.drop("previous", "mean_30"))


def forecast_volatility(
    bars: DataFrame, stocks: DataFrame, test_start: date
) -> Forecast:
    """Predict the volatility of a stock's next 21 returns, for each return from ``test_start`` on.

    The model uses weekly, monthly and quarterly mean absolute returns on a log scale, as in Corsi's (2009)
    heterogeneous autoregressive (HAR) model. Errors are reported as MAE; the baseline is the trailing volatility.
    """
    day = col("trade_date")
    realized = col("realized_pct")
    window_sizes = (5, VOLATILITY_HORIZON, VOLATILITY_HISTORY)
    features = (
        _with_trailing_volatility(compute_daily_returns(bars))
        .withColumn(
            "move",
            annualize_volatility(
                least(F.abs("daily_return"), lit(_MOVE_CLIP_THRESHOLD))
            )
            * 100,
        )
        .withColumns(
            {
                "position": row_number().over(date_ordered_window()),
                "moves_all": log1p(avg("move").over(cumulative_window())),
                **{
                    f"moves_{n}": log1p(moving_sum("move", n) / n) for n in window_sizes
                },
            }
        )
        .withColumns(
            {
                "realized_pct": lead("trailing_pct", VOLATILITY_HORIZON).over(
                    date_ordered_window()
                ),
                "realized_on": lead(day, VOLATILITY_HORIZON).over(
                    date_ordered_window()
                ),
            }
        )
        .filter((col("position") >= VOLATILITY_HISTORY) & realized.isNotNull())
    )
    prior = {f"moves_{size}": 0.25 for size in (*window_sizes, "all")}
    fitted = fit_linear(
        features.filter(col("realized_on") < test_start), log1p(realized), prior
    )
    predicted = greatest(expm1(fitted), lit(0.0)).alias("predicted_pct")
    held_out = features.filter(day >= test_start).select(
        "stock_id", day, "trailing_pct", realized, predicted
    )
    errors = {
        name: avg(F.abs(col(name) - realized))
        for name in ("predicted_pct", "trailing_pct")
    }
    return _evaluate(
        with_stock_attributes(held_out, stocks, "ticker"), errors, "volatility"
    )


def _with_trailing_volatility(returns: DataFrame) -> DataFrame:
    """Add ``trailing_pct``, the volatility of the last 21 returns.

    Lags are much cheaper than a sliding window frame, and unlike running sums they keep their precision after an
    extreme return. Subtracting the current return from each lag avoids catastrophic cancellation in the sum of squares.
    """
    lags = {
        f"lag_{k}": lag("daily_return", k).over(date_ordered_window())
        for k in range(1, VOLATILITY_HORIZON)
    }
    diffs = [col(name) - col("daily_return") for name in lags]
    sum_of_squares = (
        sum(diff * diff for diff in diffs) - sum(diffs) ** 2 / VOLATILITY_HORIZON
    )
    stddev = sqrt(sum_of_squares / (VOLATILITY_HORIZON - 1))
    return returns.withColumns(lags).select(
        *returns.columns, (annualize_volatility(stddev) * 100).alias("trailing_pct")
    )


def _evaluate(
    held_out: DataFrame, error_exprs: Mapping[str, Column], forecast_name: str
) -> Forecast:
    predictions = materialize(held_out, f"{forecast_name}-forecast")
    metrics = (
        predictions.agg(*(expr.alias(name) for name, expr in error_exprs.items()))
        .first()
        .asDict()
    )
    log.info(
        "held-out errors of the %s forecast and its baselines: %s",
        forecast_name,
        metrics,
    )
    return Forecast(predictions, metrics)
