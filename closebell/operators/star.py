"""Joins between the fact table and its two dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from closebell.operators.joins import join_skewed


def join_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with their ``trade_date`` and calendar periods.

    The calendar has one row per day however large the market is, so it is always broadcast.
    """
    days = calendar.select(
        "date_id",
        col("full_date").alias("trade_date"),
        "year",
        "quarter",
        "month",
        "week_number",
    )
    # Joins on the id imply this filter. With it on every branch of a plan, the branches can share one shuffle.
    return facts.filter(col("stock_id").isNotNull()).join(broadcast(days), "date_id")


def with_stock_attributes(
    rows: DataFrame, stocks: DataFrame, *attributes: str
) -> DataFrame:
    """Put a stock's ``attributes`` in front of each row, in place of its ``stock_id``."""
    others = [name for name in rows.columns if name != "stock_id"]
    return rows.join(stocks.select("stock_id", *attributes), "stock_id").select(
        *attributes, *others
    )


def resolve_keys(
    raw: DataFrame, stocks: DataFrame, calendar: DataFrame, *, repeats: bool = True
) -> DataFrame:
    """Add ``stock_id`` and ``date_id`` to raw bars, null where the dimension lacks the ticker or the date.

    Tickers compare verbatim and inactive stocks resolve. Pass ``repeats=False`` for rows that hold each bar
    once: no ticker can then be frequent enough to need spreading.
    """
    days = calendar.select(col("full_date").alias("trade_date"), "date_id")
    ids = stocks.select("ticker", "stock_id")
    if repeats:
        identified = join_skewed(raw, ids, ["ticker"], "left", spread_by="feed_id")
    else:
        identified = raw.join(ids, "ticker", "left")
    return identified.join(broadcast(days), "trade_date", "left").select(
        *raw.columns, "stock_id", "date_id"
    )


def filter_resolved(keyed: DataFrame) -> DataFrame:
    """The rows that both dimensions know."""
    return keyed.filter(col("stock_id").isNotNull() & col("date_id").isNotNull())


def filter_unresolved(keyed: DataFrame) -> DataFrame:
    """The rows that a load drops, with the ``reason``: an unknown 'ticker', 'date' or 'both'."""
    no_stock = col("stock_id").isNull()
    no_date = col("date_id").isNull()
    reason = when(no_stock & no_date, "both").when(no_stock, "ticker").otherwise("date")
    return keyed.filter(no_stock | no_date).withColumn("reason", reason)
