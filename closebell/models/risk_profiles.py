"""Cluster stocks into risk profiles with k-means."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from closebell.functions.series import date_ordered_window, cumulative_window
from closebell.operators.indicators import annualize_volatility, with_daily_return
from closebell.operators.star import with_stock_attributes
from closebell.settings import RETURN_LAGS
from closebell.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("volatility", "drawdown", "return_6m")

# k-means can converge to a poor local optimum, so restart while the unexplained variance ratio exceeds this threshold.
_GOOD_FIT_THRESHOLD = 0.35
_MAX_INITIALIZATIONS = 8

# A fit is poor if it exceeds either limit. A stock is misassigned if it is closer to another centroid than to its own.
MAX_UNEXPLAINED_VARIANCE = 0.4
MAX_MISASSIGNED_FRACTION = 0.02


class _ClusterMetrics(NamedTuple):
    is_poor: bool
    unexplained: float
    misplaced: float


def compute_risk_features(bars: DataFrame) -> DataFrame:
    """Compute volatility, maximum drawdown and six-month return as fractions, for stocks with enough positive closes."""
    close = col("ticks")
    returns = with_daily_return(bars.filter(col("close") > 0)).withColumns(
        {
            "from_peak": close / F.max(close).over(cumulative_window()) - 1,
            "half_year": close
            / lag(close, RETURN_LAGS["return_6m_pct"]).over(date_ordered_window())
            - 1,
        }
    )
    features = returns.groupBy("stock_id").agg(
        annualize_volatility(stddev_samp("daily_return")).alias("volatility"),
        F.min("from_peak").alias("drawdown"),
        max_by("half_year", "trade_date").alias("return_6m"),
    )
    return features.filter(col("return_6m").isNotNull())


def cluster_by_risk(bars: DataFrame, stocks: DataFrame, clusters: int = 5) -> DataFrame:
    """Return each stock's risk features and ``cluster_id``. Features are standardized so they have equal weight.

    If the best fit across all initializations is still poor, it is returned and a warning is logged.
    """
    features = materialize(
        with_stock_attributes(compute_risk_features(bars), stocks, "ticker"),
        "risk-features",
    )
    stat_exprs = (
        struct(avg(name).alias("mean"), stddev_pop(name).alias("deviation"))
        for name in FEATURES
    )
    stats = features.agg(*stat_exprs).first()
    scaled_cols = [
        (col(name) - s.mean) / s.deviation
        for name, s in zip(FEATURES, stats, strict=True)
        if s.deviation
    ]
    if not scaled_cols:
        return features.withColumn("cluster_id", lit(0))
    points = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    trials = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=clusters, seed=seed, maxIter=200, tol=1e-3, predictionCol="cluster_id"
        ).fit(points)
        clustered = model.transform(points).drop("features")
        trials.append((_evaluate_clusters(clustered, scaled_cols), clustered))
        metrics, best_clustering = min(trials, key=lambda trial: trial[0])
        if not metrics.is_poor and metrics.unexplained <= _GOOD_FIT_THRESHOLD:
            break
    log.log(
        logging.WARNING if metrics.is_poor else logging.INFO,
        "%d risk profiles leave %.1f%% of the variance (limit %.0f%%) and misplace %.1f%% of the stocks (limit %.0f%%)",
        clusters,
        *(
            100 * ratio
            for ratio in (
                metrics.unexplained,
                MAX_UNEXPLAINED_VARIANCE,
                metrics.misplaced,
                MAX_MISASSIGNED_FRACTION,
            )
        ),
    )
    return best_clustering


def _evaluate_clusters(
    clustered: DataFrame, scaled_cols: list[Column]
) -> _ClusterMetrics:
    """Evaluate clusters against recomputed centroids, which differ from the model's if it stopped early."""
    centroids = clustered.groupBy("cluster_id").agg(*map(avg, scaled_cols)).collect()
    distances = {
        cluster: sum(
            (value - mean) ** 2
            for value, mean in zip(scaled_cols, centroid, strict=True)
        )
        for cluster, *centroid in centroids
    }
    assigned_distance = coalesce(
        *(
            when(col("cluster_id") == cluster, distance)
            for cluster, distance in distances.items()
        )
    )
    is_misassigned = assigned_distance > array_min(array(*distances.values()))
    unexplained, misassigned = clustered.agg(
        avg(assigned_distance) / len(scaled_cols), avg(is_misassigned.cast("int"))
    ).first()
    return _ClusterMetrics(
        unexplained > MAX_UNEXPLAINED_VARIANCE
        or misassigned > MAX_MISASSIGNED_FRACTION,
        unexplained,
        misassigned,
    )
