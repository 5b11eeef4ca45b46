"""Validation rules applied to bars before they are loaded into the warehouse."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nanvl, try_divide, when

from closebell.schemas import PRICE, PRICE_COLUMNS
from closebell.settings import MAX_DAILY_MOVE

# Error types of the four standard rules, in evaluation order.
NULL_CLOSE = "NULL_CLOSE"
INVALID_PRICE = "INVALID_PRICE"
OHLC_INVALID = "OHLC_INVALID"
PRICE_ANOMALY = "PRICE_ANOMALY"
ERROR_TYPES = (NULL_CLOSE, INVALID_PRICE, OHLC_INVALID, PRICE_ANOMALY)

# Optional fifth rule, for loads that must not fail when a price overflows the fact table's price type.
PRICE_OVERFLOW = "PRICE_OVERFLOW"


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Each input row is in exactly one of the two, and rejects include ``error_type``."""

    clean: DataFrame
    rejects: DataFrame


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, because Spark treats NaN as greater than any price."""
    float_columns = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("double", "float")
    ]
    return df.withColumns(
        {name: nanvl(df[name], lit(None).cast(dtype)) for name, dtype in float_columns}
    )


def daily_move() -> Column:
    """Return the absolute fractional change from the row's ``prev_close`` to ``close``, or null on a zero divisor."""
    return F.abs(try_divide("close", "prev_close") - 1)


def has_invalid_prices() -> Column:
    """Return a predicate for bars with a non-positive close or a high below the low."""
    return (col("close") <= 0) | (col("high") < col("low"))


def with_error_type(raw_bars: DataFrame, max_move: float = MAX_DAILY_MOVE) -> DataFrame:
    """Add ``error_type`` to raw bars: the first rule that the row fails, or null if it is valid.

    Nulls are allowed in every column except ``close``. The daily move check is skipped without a ``prev_close`` column.
    Bars from a custom source must go through :func:`nan_to_null` first, as feed bars do.
    """
    error_type = (
        when(col("close").isNull(), NULL_CLOSE)
        .when(col("close") <= 0, INVALID_PRICE)
        .when(col("high") < col("low"), OHLC_INVALID)
    )
    if "prev_close" in raw_bars.columns:
        error_type = error_type.when(daily_move() > max_move, PRICE_ANOMALY)
    return raw_bars.withColumn("error_type", error_type)


def with_overflow_rejected(validated_bars: DataFrame) -> DataFrame:
    """Mark otherwise valid rows as ``PRICE_OVERFLOW`` if a price overflows the stored type after rounding."""
    overflow_flags = (
        col(name).isNotNull() & col(name).try_cast(PRICE).isNull()
        for name in PRICE_COLUMNS
    )
    return validated_bars.withColumn(
        "error_type",
        coalesce("error_type", when(greatest(*overflow_flags), PRICE_OVERFLOW)),
    )


def validate(raw_bars: DataFrame, max_move: float = MAX_DAILY_MOVE) -> ValidationResult:
    """Validate raw bars and split them into valid and rejected rows."""
    return split_by_error_type(with_error_type(raw_bars, max_move))


def split_by_error_type(validated_bars: DataFrame) -> ValidationResult:
    """Split bars into valid and rejected rows based on their ``error_type`` column."""
    is_rejected = col("error_type").isNotNull()
    return ValidationResult(
        validated_bars.filter(~is_rejected).drop("error_type"),
        validated_bars.filter(is_rejected),
    )
