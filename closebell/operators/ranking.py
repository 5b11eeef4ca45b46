"""Distributed ranking, row numbering and exact medians for data too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    floor,
    row_number,
    spark_partition_id,
)

from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize


def get_top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def with_preceding_weight_sum(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``weight_before``, the exclusive prefix sum of ``weight``. ``order_by`` must not have ties.

    Rows are range-partitioned and summed in parallel. Only the totals, one per shuffle partition, go through a
    single task. Spark picks range boundaries by sampling, so the partitions are materialized before being read twice.
    """
    partitioned = df.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), "_weight": weight}
    )
    partitioned = materialize(partitioned, "ranges")

    def exclusive_prefix_sum(window) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_weight")

    partition_totals = partitioned.groupBy("_range").agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = partition_totals.select(
        "_range", exclusive_prefix_sum(Window.orderBy("_range")).alias("_offset")
    )
    weight_before = col("_offset") + exclusive_prefix_sum(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, weight_before.alias("weight_before")
    )


def compute_exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group, for groups of any size. Null groups and values are ignored."""
    value_counts = (
        df.dropna(subset=[group_col, value_col]).groupBy(group_col, value_col).count()
    )
    ranked = with_preceding_weight_sum(
        value_counts, [col(group_col), col(value_col)], col("count")
    )
    first_index = col("weight_before")
    last_index = col("weight_before") + col("count") - 1
    midpoints = ranked.groupBy(group_col).agg(
        ((F.min(first_index) + F.max(last_index)) / 2).alias("middle")
    )
    is_middle_value = (first_index <= ceil("middle")) & (last_index >= floor("middle"))
    middle_values = join_skewed(
        ranked, midpoints, [group_col], spread_by=value_col, condition=is_middle_value
    )
    return middle_values.groupBy(group_col).agg(avg(value_col).alias("median"))
