"""Stock co-movement analysis: correlated pairs, connected groups and the common market factor."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    struct,
    to_json,
    xxhash64,
)

from closebell.functions.matrices import to_matrix
from closebell.models.return_series import ReturnSeries
from closebell.operators.components import find_connected_components
from closebell.operators.joins import join_skewed
from closebell.operators.similarity import (
    BLOCK_ROWS,
    LshParams,
    find_similar_pairs,
    find_spanning_edges,
)
from closebell.sources.scratch import materialize

PAIR_CORRELATION_THRESHOLD = 0.8
EDGE_CORRELATION_THRESHOLD = 0.7

# These LSH parameters give a false negative rate of 2% at correlation 0.8, and 1 in 25,000 at 0.9.
PAIR_HASHING = LshParams(bits=12, tables=60)


def find_correlated_pairs(
    series: ReturnSeries,
    threshold: float = PAIR_CORRELATION_THRESHOLD,
    lsh_params: LshParams = PAIR_HASHING,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find stock pairs, regardless of sector, whose return ``correlation`` is at least ``threshold``."""
    vectors = series.standardized().select(col("ticker").alias("id"), "vector")
    return find_similar_pairs(vectors, threshold, lsh_params, block_rows).toDF(
        "ticker_a", "ticker_b", "correlation"
    )


def find_comovement_groups(
    series: ReturnSeries,
    threshold: float = EDGE_CORRELATION_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each stock to its connected component in the graph of high correlations within its sector.

    Stocks with identical series are linked directly and deduplicated before the similarity search.
    """
    duplicate_edges = _duplicate_series_edges(series.varying())
    deduped = replace(
        series,
        stocks=series.stocks.join(
            duplicate_edges, col("ticker") == col("a"), "left_anti"
        ),
    )
    vectors = deduped.standardized().select(
        col("ticker").alias("id"), _sector_key().alias("group"), "vector"
    )
    components = find_connected_components(
        find_spanning_edges(vectors, threshold, block_rows).unionByName(duplicate_edges)
    )
    group_sizes = components.groupBy(col("root").alias("group_ticker")).agg(
        (count("*") + 1).alias("group_size")
    )
    assigned = series.varying().join(components, col("ticker") == col("node"), "left")
    members = assigned.select(
        "ticker", coalesce("root", "ticker").alias("group_ticker")
    )
    return join_skewed(
        members, group_sizes, ["group_ticker"], "left", spread_by="ticker"
    ).fillna({"group_size": 1})


def compute_market_factor(series: ReturnSeries) -> DataFrame:
    """Compute each stock's correlation (``loading``) with the first principal component of all standardized series.

    The component is the top eigenvector of a days-by-days Gram matrix whose size is independent of the number of
    stocks. Each task computes a partial sum, and only the aggregated matrix is decomposed on the driver.
    """
    vectors = series.standardized()
    factor, explained_variance_ratio = _first_principal_component(
        vectors, len(series.days)
    )

    @arrow_udf("double")
    def loading_udf(vector: pa.Array) -> pa.Array:
        return pa.array(to_matrix(vector) @ factor)

    return vectors.select(
        "ticker",
        loading_udf("vector").alias("loading"),
        lit(explained_variance_ratio).alias("explained_share"),
    )


def _sector_key() -> Column:
    """Encode the sector as a null-safe JSON key, so that a null sector cannot collide with any sector name."""
    return to_json(struct("sector"))


def _duplicate_series_edges(stocks: DataFrame) -> DataFrame:
    """Link each stock ``a`` to the lowest ticker ``b`` with the same sector and series, excluding self-loops."""
    hashes = (xxhash64(lit(seed), _sector_key(), "days", "returns") for seed in (0, 1))
    fingerprints = stocks.select(
        col("ticker").alias("a"), array(*hashes).alias("fingerprint")
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("a").alias("b"), count("*").alias("alike")
    )
    duplicates = materialize(
        representatives.filter(col("alike") > 1), "repeated-series"
    )
    edges = join_skewed(fingerprints, duplicates, ["fingerprint"], spread_by="a")
    return edges.filter(col("a") != col("b")).select("a", "b")


def _first_principal_component(
    vectors: DataFrame, num_days: int
) -> tuple[np.ndarray, float]:
    """Return the first principal component, signed so the loadings have a positive sum, and the mean squared loading."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so that the last row holds the vector sum and the row count.
        gram = np.zeros((num_days + 1, num_days + 1))
        for batch in batches:
            matrix = np.column_stack([to_matrix(batch["vector"]), np.ones(len(batch))])
            gram += matrix.T @ matrix
        indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": indices, "value": gram.ravel()[indices]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    if not totals.num_rows:
        return np.zeros(num_days), 0.0
    lower = np.zeros((num_days + 1, num_days + 1))
    lower.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(lower[:num_days, :num_days], UPLO="L")
    factor = eigenvectors[:, -1]
    return factor if lower[num_days, :num_days] @ factor >= 0 else -factor, float(
        eigenvalues[-1] / lower[num_days, num_days]
    )
