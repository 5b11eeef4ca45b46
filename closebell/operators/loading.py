"""Transform validated feed rows into fact rows. Each bar's first delivery is kept, and stored bars are immutable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, trunc

from closebell.functions.exact import to_stored_price
from closebell.operators.joins import prefilter_by_keys
from closebell.operators.validation import validate
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS


def deduplicate_deliveries(
    deliveries: DataFrame, value_columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Keep the ``value_columns`` of the lowest ``feed_id`` per ticker and trade date, and count ``delivered_rows``.

    Unlike a window, an aggregation reduces a heavily duplicated bar to one row per task before the shuffle.
    Rows that share a ``feed_id`` are exact duplicates, so all values come from the same delivery.
    """
    first_values = (min_by(name, "feed_id").alias(name) for name in value_columns)
    return deliveries.groupBy(*BAR_KEY).agg(
        *first_values, count("*").alias("delivered_rows")
    )


def filter_valid_deliveries(raw: DataFrame) -> DataFrame:
    """Return the raw bars that pass validation and have a non-null ticker and trade date."""
    return validate(raw).clean.filter(
        col("ticker").isNotNull() & col("trade_date").isNotNull()
    )


def filter_new_bars(keyed_bars: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the bars whose ``stock_id`` and ``date_id`` pair is not yet in the fact table."""
    join_keys = ["stock_id", "date_id"]
    existing_keys = prefilter_by_keys(
        facts.select(*join_keys),
        keyed_bars.select(*join_keys),
        bounded_by=keyed_bars.select(*join_keys),
    )
    return keyed_bars.join(existing_keys, join_keys, "left_anti")


def select_fact_columns(keyed_bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns and ``extra_columns``, rounding prices to four decimal places."""
    prices = (to_stored_price(name).alias(name) for name in PRICE_COLUMNS)
    return keyed_bars.select(
        "stock_id", "date_id", *prices, col("volume").cast("long"), *extra_columns
    )


def arrange_for_write(bars: DataFrame) -> DataFrame:
    """Range-partition and sort bars by month, then stock, to produce evenly sized files.

    Date-filtered reads can then skip other months' files, and per-stock aggregations reduce a month of bars
    to one row before the shuffle.
    """
    cluster_keys = (trunc("trade_date", "month"), col("stock_id"))
    return bars.repartitionByRange(*cluster_keys).sortWithinPartitions(
        *cluster_keys, "trade_date"
    )
