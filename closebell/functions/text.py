"""String formatting of numbers and timestamps for messages and exports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    rpad,
    substr,
    substring_index,
    transform,
    when,
)


def format_plain_decimal(number: Column) -> Column:
    """Format a double in its shortest decimal form, with at least one decimal place and no scientific notation."""
    # Binding the string to a lambda argument evaluates the cast once, however often it is referenced.
    return transform(array(number.cast("string")), _expand_scientific_notation)[0]


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DDTHH:MM:SS``, plus six fractional digits if it has microseconds."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def _expand_scientific_notation(text: Column) -> Column:
    exponent = substring_index(text, "E", -1).cast("int")
    digits = regexp_replace(text, r"^-|\.|0*E.*", "")
    fraction = when(
        length(digits) > exponent + 1, substr(digits, exponent + 2)
    ).otherwise("0")
    large_form = concat(rpad(digits, exponent + 1, "0"), lit("."), fraction)
    small_form = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    sign = when(text.startswith("-"), "-").otherwise("")
    return when(
        text.contains("E"),
        concat(sign, when(exponent < 0, small_form).otherwise(large_form)),
    ).otherwise(text)
