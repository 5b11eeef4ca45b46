"""Anomaly scores for stored bars that pass the four validation rules but may still be bad data.

Each bar has a set of anomaly features, normalized by the typical values for its stock. Each feature is then
scaled by its market-wide distribution, so that 0 is the median and 1 is the 99th percentile. A bar's score is
the maximum of its scaled features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    expm1,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile,
    struct,
    weekday,
    when,
)

from closebell.functions.barrier import expand_struct_once
from closebell.functions.series import date_ordered_window, full_series_window
from closebell.operators.star import with_stock_attributes
from closebell.schemas import PRICE_COLUMNS
from closebell.sources.scratch import materialize

SUSPECT_SCORE_THRESHOLD = 3.0

# A stock's typical move is its mean absolute log return. Each return is clipped at the max; the mean is floored at the min.
_MAX_TYPICAL_MOVE = 0.1
_MIN_TYPICAL_MOVE = 0.001

# Some features are zero for almost every bar, so the scale needs a lower bound to avoid division by zero.
_MIN_SCALE = 0.05
_BIN_WIDTH = 0.01


def compute_anomaly_features(bars: DataFrame) -> DataFrame:
    """Compute one column per anomaly feature for each bar with a positive close and no inverted high/low range.

    The daily move validation rule needs the feed's own previous close, which is not stored. A large move from the
    previous stored close is therefore treated as a feature and never filters the bar out.
    """
    prices = bars.filter(col("close") > 0).select(
        "stock_id",
        "trade_date",
        *(col(name).cast("double") for name in PRICE_COLUMNS),
        log1p(when(col("volume") < 0, 0).otherwise(col("volume"))).alias("log_volume"),
    )
    lag_lead_cols = {
        "prev_date": lag("trade_date").over(date_ordered_window()),
        "prev_close": lag("close").over(date_ordered_window()),
        "next_close": lead("close").over(date_ordered_window()),
    }
    log_return = log(col("close") / col("prev_close"))
    next_log_return = log(col("next_close") / col("close"))
    clipped_move = when(
        F.abs(log_return) > _MAX_TYPICAL_MOVE, _MAX_TYPICAL_MOVE
    ).otherwise(F.abs(log_return))
    baseline_cols = {
        "usual_move": greatest(
            avg(clipped_move).over(full_series_window()), lit(_MIN_TYPICAL_MOVE)
        ),
        "usual_volume": avg("log_volume").over(full_series_window()),
    }
    is_inverted = (col("high") < col("low")).eqNullSafe(True)
    valid_bars = (
        prices.withColumns(lag_lead_cols)
        .withColumns(baseline_cols)
        .filter(~is_inverted)
    )

    def normalize(distance: Column) -> Column:
        return distance / col("close") / col("usual_move")

    def distance_outside_range(name: str) -> Column:
        return normalize(
            greatest(col(name) - col("high"), col("low") - col(name), lit(0.0))
        )

    # A large opening gap is normal after a missing session, and an open outside the bar's range has its own feature.
    is_consecutive = datediff("trade_date", "prev_date") <= when(
        weekday("trade_date") == 0, 3
    ).otherwise(1)
    gap = normalize(F.abs(col("open") - col("prev_close")))
    reversal = when(
        log_return * next_log_return < 0,
        least(F.abs(log_return), F.abs(next_log_return)),
    ).otherwise(0.0)
    return valid_bars.select(
        "stock_id",
        "trade_date",
        *(
            distance_outside_range(name).alias(f"{name}_outside_range")
            for name in ("open", "close", "vwap")
        ),
        normalize(col("high") - col("low")).alias("wide_range"),
        when(is_consecutive & (distance_outside_range("open") == 0), gap).alias(
            "opening_gap"
        ),
        (F.abs(log_return) / col("usual_move")).alias("large_move"),
        (reversal / col("usual_move")).alias("jump_undone_next_day"),
        F.abs(col("log_volume") - col("usual_volume")).alias("unusual_volume"),
    )


def score_bars(
    bars: DataFrame, stocks: DataFrame, threshold: float = SUSPECT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each valid bar's anomaly ``score``, its highest-scoring feature (``reason``) and an ``is_suspect`` flag."""
    features = materialize(
        with_stock_attributes(compute_anomaly_features(bars), stocks, "ticker"),
        "symptoms",
    )
    feature_names = features.drop("ticker", "trade_date").columns
    quantiles = _estimate_feature_quantiles(features, feature_names)
    feature_scores = []
    for name in feature_names:
        median, p99 = quantiles.get(name, (0.0, 0.0))
        score = (col(name) - median) / max(p99 - median, _MIN_SCALE)
        feature_scores.append(struct(score.alias("score"), lit(name).alias("reason")))
    scored = features.select(
        "ticker", "trade_date", expand_struct_once(greatest(*feature_scores))
    )
    return scored.withColumn("is_suspect", col("score") > threshold)


def _estimate_feature_quantiles(
    features: DataFrame, feature_names: list[str]
) -> dict[str, list[float]]:
    """Estimate the median and 99th percentile of each feature.

    Quantiles come from a histogram with logarithmic bins. It has at most a few thousand rows per feature and,
    unlike a quantile sketch, gives the same result regardless of partitioning.
    """
    values = features.unpivot([], feature_names, "symptom", "value").filter(
        col("value").isNotNull()
    )
    histogram = values.groupBy(
        "symptom", floor(log1p("value") / _BIN_WIDTH).alias("bin")
    ).count()
    quantiles = percentile(expm1(col("bin") * _BIN_WIDTH), [0.5, 0.99], col("count"))
    return dict(histogram.groupBy("symptom").agg(quantiles).collect())
