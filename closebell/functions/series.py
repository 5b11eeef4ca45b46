"""Window specs and moving sums over each stock's bars in date order.

Spark recomputes a sliding frame for every row but updates a cumulative frame in constant time. Moving sums
are therefore computed as differences of cumulative sums, so a 200-bar window costs the same as a 7-bar one.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def date_ordered_window(key: str = "stock_id") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ascending trade date."""
    return Window.partitionBy(key).orderBy("trade_date")


def cumulative_window(key: str = "stock_id") -> WindowSpec:
    """Return a window over the current bar and all preceding bars in its series."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(key: str = "stock_id") -> WindowSpec:
    """Return a window over all bars in a series, ordered like the other windows so they share one sort."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def moving_sum(value: Column | str, num_bars: int, key: str = "stock_id") -> Column:
    """Sum ``value`` over the last ``num_bars`` bars, or over all available bars if there are fewer."""
    lagged_window = date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, -num_bars
    )
    return F.sum(value).over(cumulative_window(key)) - coalesce(
        F.sum(value).over(lagged_window), lit(0)
    )


def trailing_sum(column: str, days: int, key: str = "stock_id") -> Column:
    """Sum a column from ``days`` calendar days before the current bar through the current bar."""
    # Written in SQL because ``rangeBetween`` gives its bounds a type that is incompatible with date columns.
    lagged_window = f"PARTITION BY {key} ORDER BY trade_date RANGE BETWEEN UNBOUNDED PRECEDING AND {days + 1} PRECEDING"
    return F.sum(column).over(cumulative_window(key)) - coalesce(
        expr(f"sum({column}) OVER ({lagged_window})"), lit(0)
    )
