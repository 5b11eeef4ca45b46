"""Cosine similarity search over unit vectors. Each search uses the same algorithm regardless of input size.

:func:`find_similar_pairs` verifies candidates from locality-sensitive hashing (LSH), so it may miss a few pairs.
:func:`find_spanning_edges` is exact and prunes only what an angular bound rules out. Both split the vectors into
blocks of bounded size. A task multiplies a *tile* (two blocks, or a block with itself) and emits only the dot products
that meet the threshold.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    acos,
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from closebell.functions.matrices import (
    union_components,
    iter_key_groups,
    find_tile_matches,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from closebell.operators.joins import join_skewed
from closebell.operators.ranking import with_preceding_weight_sum
from closebell.schemas import DOUBLE, make_schema
from closebell.sources.scratch import materialize

log = logging.getLogger(__name__)

# A full block of one-year vectors takes 32 MB.
BLOCK_ROWS = 16_384

_ORDERING_BITS = 48

# Well above the floating-point error of an angle, so rounding never causes a tile to be pruned.
_ANGLE_MARGIN = 1e-6


class LshParams(NamedTuple):
    """Random-hyperplane LSH with ``tables`` independent hash tables of ``bits`` fixed hyperplanes each (Charikar, 2002).

    Each extra bit nearly halves the comparisons per table, and needs about 25% more tables for the same recall.
    """

    bits: int
    tables: int

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two vectors with this cosine similarity share no bucket."""
        return (1 - (1 - math.acos(similarity) / math.pi) ** self.bits) ** self.tables


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    lsh_params: LshParams,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find id pairs ``low`` < ``high`` that share an LSH bucket and whose ``similarity`` (dot product) meets the threshold.

    ``vectors`` must have a unique ``id`` and a unit ``vector``. Whether a pair is found depends only on its two
    vectors. Each pair is emitted once, from the first hash table in which they collide.
    """
    bits = lsh_params.bits

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, ("bucket", "tile"), shortest=2):
            ids = tile["id"]
            buckets = to_matrix(tile["buckets"])
            earlier_buckets = buckets[:, : tile["bucket"][0].as_py() >> bits]
            for left, right, similarities in find_tile_matches(tile, threshold):
                for table_buckets in earlier_buckets.T:
                    no_collision = table_buckets[left] != table_buckets[right]
                    left = left[no_collision]
                    right = right[no_collision]
                    similarities = similarities[no_collision]
                yield pa.record_batch(
                    {
                        "a": ids.take(left),
                        "b": ids.take(right),
                        "similarity": similarities.clip(max=1),
                    }
                )

    signatures = materialize(
        vectors.select("id", "vector", _lsh_signatures(lsh_params).alias("buckets")),
        "signatures",
    )
    bucketed = signatures.withColumn("bucket", explode("buckets"))
    block_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    oversized_buckets = materialize(
        block_counts.filter(col("blocks") > 1), "crowded-buckets"
    )
    tiled = (
        join_skewed(bucketed, oversized_buckets, ["bucket"], "left", spread_by="id")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("id"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            least("block", "partner") * col("blocks") + greatest("block", "partner"),
        )
    )
    id_type = vectors.schema["id"].dataType
    schema = make_schema(a=id_type, b=id_type, similarity=DOUBLE)
    pairs = (
        tiled.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "id")
        .mapInArrow(verify_candidates, schema)
    )
    return pairs.select(
        least("a", "b").alias("low"), greatest("a", "b").alias("high"), "similarity"
    )


def find_spanning_edges(
    vectors: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find edges (``a``, ``b``) with the same connected components as all within-group pairs meeting the threshold.

    ``vectors`` must have a unique ``id``, a non-null ``group`` and a unit ``vector``. Each task emits fewer edges than
    it has vectors. If a group has no tight clusters, no tile can be pruned and the cost is quadratic in the group size.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        roots = np.arange(len(tile))
        for left, right, _ in find_tile_matches(tile, threshold):
            roots = union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {"a": tile["id"].take(non_roots), "b": tile["id"].take(roots[non_roots])}
        )

    blocked_vectors = assign_blocks(vectors, block_rows)
    block_pairs = materialize(
        build_block_pairs(blocked_vectors, threshold), "block-partners"
    )
    tile_counts = (
        block_pairs.filter("block <= partner")
        .agg(count_if(~col("in_reach")), count("*"))
        .first()
    )
    log.info("%d of %d tiles are skipped", *tile_counts)
    tiled = blocked_vectors.join(block_pairs.filter("in_reach"), ["group", "block"])
    id_type = vectors.schema["id"].dataType
    tiles = tiled.groupBy(
        "group", least("block", "partner"), greatest("block", "partner")
    )
    return tiles.applyInArrow(build_spanning_forest, make_schema(a=id_type, b=id_type))


def assign_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Add a ``block`` id of up to ``block_rows`` rows, sorting by LSH signature so similar vectors tend to be adjacent."""
    signatures = materialize(
        vectors.withColumn("side", _lsh_signatures(LshParams(_ORDERING_BITS, 1))[0]),
        "signatures",
    )
    ranked = with_preceding_weight_sum(
        signatures, [col("group"), col("side"), col("id")], lit(1)
    )
    return ranked.select(
        *vectors.columns, floor(col("weight_before") / block_rows).alias("block")
    )


def build_block_pairs(blocked_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each group's (``block``, ``partner``) pairs, flagged ``in_reach`` if their vectors could meet the threshold.

    The angle between two vectors is at least the angle between their blocks' centroids minus both angular radii.
    """

    def compute_bounding_cap(block: pa.Table) -> pa.Table:
        matrix = to_matrix(block["vector"])
        centroid = normalize_rows(matrix.mean(axis=0, keepdims=True))
        radius = np.arccos(np.clip((matrix @ centroid.T).min(axis=0), -1, 1))
        block_key = block.select(["group", "block"])[:1]
        return block_key.append_column("centre", to_vectors(centroid)).append_column(
            "radius", pa.array(radius)
        )

    schema = blocked_vectors.select(
        "group", "block", col("vector").alias("centre"), lit(0.0).alias("radius")
    ).schema
    caps = materialize(
        blocked_vectors.groupBy("group", "block").applyInArrow(
            compute_bounding_cap, schema.toNullable()
        ),
        "block-caps",
    )
    partner_caps = caps.toDF("group", "partner", "other_centre", "other_radius")
    cosine = aggregate(
        zip_with("centre", "other_centre", lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    min_angle = (
        acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))
        - col("radius")
        - col("other_radius")
    )
    is_candidate = min_angle <= math.acos(threshold) + _ANGLE_MARGIN
    return caps.join(partner_caps, "group").select(
        "group", "block", "partner", is_candidate.alias("in_reach")
    )


def _lsh_signatures(lsh_params: LshParams) -> Column:
    """Return the bucket id of ``vector`` in each hash table, with the table index encoded in the high bits."""
    bits, tables = lsh_params

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        buckets = np.empty((len(matrix), tables), dtype=np.int64)
        for table in range(tables):
            hyperplanes = np.random.default_rng(table).standard_normal(
                (matrix.shape[1], bits)
            )
            buckets[:, table] = (matrix @ hyperplanes > 0) @ (1 << np.arange(bits)) + (
                table << bits
            )
        return to_vectors(buckets)

    return hash_vectors("vector")
