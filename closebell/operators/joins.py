"""Join helpers that check sizes before broadcasting and salt hot keys to handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

ROWS_PER_SALT_BUCKET = 100_000

# Salt buckets are hashed to shuffle partitions. This many per partition spreads rows evenly; more would not help.
_SALT_BUCKETS_PER_PARTITION = 4

# The hot key list is broadcast, so its size is capped. A key beyond the cap is joined unsalted,
# and accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, *, bounded_by: DataFrame
) -> DataFrame:
    """Drop rows of ``df`` with no match in ``keys_df`` ahead of a join, if this is possible without a shuffle.

    ``keys_df`` must have no more rows than ``bounded_by``. Spark cannot infer that bound after a join, and would
    shuffle all of ``df`` for a few keys. If ``bounded_by`` is too large to broadcast, ``df`` is returned unchanged.
    """
    if can_broadcast(bounded_by) and not can_broadcast(df):
        return df.join(broadcast(keys_df.distinct()), keys_df.columns, "left_semi")
    return df


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    condition: Column | None = None,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise each hot key is salted into buckets of about
    ``rows_per_lane`` rows by hashing the id column ``spread_by``, and only the hot keys' lookup rows are replicated
    per bucket. ``how`` must be inner, left, left_semi or left_anti. The result is the same as a regular join.
    """
    join_keys = list(keys)
    if can_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        hot_keys = _find_hot_keys(df, keys, rows_per_lane)
        # The partition id spreads exact duplicates across buckets and, unlike a random salt, is stable on retry.
        salt = pmod(xxhash64(spread_by, spark_partition_id()), col("_lanes"))
        all_salts = explode(sequence(lit(0), col("_lanes") - 1))
        df = (
            _with_salt_bucket_count(df, hot_keys, keys)
            .withColumn("_lane", salt)
            .drop("_lanes")
        )
        lookup_df = (
            _with_salt_bucket_count(lookup_df, hot_keys, keys)
            .withColumn("_lane", all_salts)
            .drop("_lanes")
        )
        join_keys.append("_lane")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key) == col(lookup_key) for key, lookup_key in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_lane", *key_aliases.values())


def _find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_lane: int) -> DataFrame:
    frequent_keys = df.groupBy(*keys).count().filter(col("count") > rows_per_lane)
    hot_keys = frequent_keys.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_count = least(ceil(col("count") / rows_per_lane), lit(max_buckets)).alias(
        "_lanes"
    )
    return hot_keys.select(
        *(col(key).alias(f"_hot_{key}") for key in keys), bucket_count
    )


def _with_salt_bucket_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_conditions = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    joined = df.join(broadcast(hot_keys), join_conditions, "left")
    return joined.select(*df.columns, coalesce("_lanes", lit(1)).alias("_lanes"))
