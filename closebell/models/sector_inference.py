"""Infer each stock's sector from its returns, to fill in and validate the manually maintained sector labels.

This is a nearest-centroid classifier: a stock gets the sector whose summed return vector has the highest cosine
similarity to its own. Its vector is first subtracted from its own sector's sum (leave-one-out) to avoid label leakage.
"""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from closebell.functions.matrices import to_matrix, normalize_rows
from closebell.models.return_series import ReturnSeries
from closebell.sources.scratch import materialize

log = logging.getLogger(__name__)


def infer_sectors(
    series: ReturnSeries, stocks_per_task: int = 8192, sectors_per_task: int = 512
) -> DataFrame:
    """Return each stock's stored ``sector`` and ``predicted_sector``, which is null only if no other stock has one."""
    vectors = materialize(series.damped(), "vectors")
    num_stocks, num_sectors = vectors.agg(
        count("*"), approx_count_distinct("sector")
    ).first()
    candidates = _find_candidate_sectors(
        vectors,
        blocks=num_stocks // stocks_per_task + 1,
        pages=num_sectors // sectors_per_task + 1,
    )
    best_sector = max_by("candidate", struct("closeness", "candidate")).alias(
        "predicted_sector"
    )
    predictions = materialize(
        candidates.groupBy("ticker", "sector").agg(best_sector), "sectors"
    )
    log.info(
        "leave-one-out accuracy of the inferred sectors: %s", accuracy(predictions)
    )
    return predictions


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labeled stocks whose predicted sector matches the stored one."""
    is_correct = col("sector").eqNullSafe(col("predicted_sector")).cast("double")
    return predictions.filter(col("sector").isNotNull()).agg(avg(is_correct)).first()[0]


def _sum_vectors_by_sector(vectors: DataFrame) -> DataFrame:
    """Return each sector's ``name``, stock count (``members``) and element-wise vector sum (``total``)."""
    exploded = vectors.filter(col("sector").isNotNull()).select(
        col("sector").alias("name"), posexplode("vector")
    )
    daily_totals = exploded.groupBy("name", "pos").agg(
        F.sum("col").alias("total"), count("*").alias("members")
    )
    sorted_totals = sort_array(collect_list(struct("pos", "total")))
    return daily_totals.groupBy("name").agg(
        F.max("members").alias("members"), sorted_totals["total"].alias("total")
    )


def _find_candidate_sectors(vectors: DataFrame, blocks: int, pages: int) -> DataFrame:
    """Find each stock's nearest sector within each page (hash bucket) of sectors.

    Sectors are free text with unbounded cardinality, so they are not broadcast. Instead, each block of stocks is
    cogrouped with each page in a shuffle. There is usually only one page.
    """

    def find_nearest_sector(stocks: pa.Table, sectors: pa.Table) -> pa.Table:
        similarity = np.full(len(stocks), -np.inf)
        candidate = pa.nulls(len(stocks), pa.string())
        if len(stocks) and len(sectors):
            sectors = sectors.sort_by([("name", "descending")])
            matrix = to_matrix(stocks["vector"])
            totals = to_matrix(sectors["total"])
            scores = matrix @ normalize_rows(totals).T
            sector_idx = (
                pc.index_in(stocks["sector"], sectors["name"]).fill_null(-1).to_numpy()
            )
            member_idx = np.flatnonzero(sector_idx >= 0)
            sector_idx = sector_idx[member_idx]
            member_vectors = matrix[member_idx]
            loo_scores = (
                member_vectors * normalize_rows(totals[sector_idx] - member_vectors)
            ).sum(axis=1)
            scores[member_idx, sector_idx] = np.where(
                sectors["members"].to_numpy()[sector_idx] > 1, loo_scores, -np.inf
            )
            # Round so that floating-point error from the leave-one-out subtraction does not break ties.
            scores = scores.round(9)
            similarity = scores.max(axis=1)
            candidate = sectors["name"].take(
                pa.array(scores.argmax(axis=1), mask=np.isinf(similarity))
            )
        return pa.table(
            {
                "ticker": stocks["ticker"],
                "sector": stocks["sector"],
                "candidate": candidate,
                "closeness": similarity,
            }
        )

    def hash_bucket(num_buckets: int, key: str) -> Column:
        return pmod(F.hash(key), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    stock_side = vectors.withColumn("block", hash_bucket(blocks, "ticker")).withColumn(
        "page", explode_buckets(pages)
    )
    sector_side = (
        _sum_vectors_by_sector(vectors)
        .withColumn("page", hash_bucket(pages, "name"))
        .withColumn("block", explode_buckets(blocks))
    )
    cogrouped = stock_side.groupBy("block", "page").cogroup(
        sector_side.groupBy("block", "page")
    )
    return cogrouped.applyInArrow(
        find_nearest_sector,
        "ticker string, sector string, candidate string, closeness double",
    )
