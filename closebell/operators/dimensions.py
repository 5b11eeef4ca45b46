"""Build and update the calendar and stock dimensions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    expr,
    lit,
    max_by,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from closebell.functions.dates import timestamp_ntz_literal

# Stock attributes sourced from the watchlist, and the columns that must be non-null for an entry to be accepted.
DESCRIPTIVE_COLUMNS = ("company_name", "sector", "exchange")
REQUIRED_WATCHLIST_COLUMNS = ("symbol", "company_name", "exchange")

_SATURDAY = 5


def build_missing_calendar_rows(
    calendar: DataFrame, start: date, end: date, first_id: int
) -> DataFrame:
    """Build rows for the dates from ``start`` to ``end`` missing from ``calendar``, with ids from ``first_id`` up.

    ``week_number`` is the ISO week but ``year`` is the calendar year, so 1 January can fall in week 53.
    """
    full_date = date_add(lit(start), col("id").cast("int"))
    date_spine = calendar.sparkSession.range(
        (end - start).days + 1, numPartitions=1
    ).select(
        (col("id") + first_id).alias("date_id"),
        full_date.alias("full_date"),
        date_format(full_date, "EEEE").alias("day_of_week"),
        weekofyear(full_date).alias("week_number"),
        month(full_date).alias("month"),
        quarter(full_date).alias("quarter"),
        year(full_date).alias("year"),
        (weekday(full_date) >= _SATURDAY).alias("is_weekend"),
        lit(False).alias("is_holiday"),
    )
    return date_spine.join(
        broadcast(calendar.select("full_date")), "full_date", "left_anti"
    )


def count_bars_per_day(facts: DataFrame) -> DataFrame:
    """Count the ``bars`` for each ``date_id`` present in the fact table."""
    return facts.groupBy("date_id").agg(count("*").alias("bars"))


def with_holiday_flag(calendar: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Flag weekdays with no trading as holidays, within the date range of ``trading_days``."""
    joined = calendar.join(
        broadcast(trading_days.select("date_id", lit(True).alias("traded"))),
        "date_id",
        "left",
    )
    traded_dates = joined.filter("traded")
    in_range = col("full_date").between(
        *(traded_dates.agg(agg_fn("full_date")).scalar() for agg_fn in (F.min, F.max))
    )
    is_holiday = col("traded").isNull() & (weekday("full_date") < _SATURDAY)
    return joined.withColumn(
        "is_holiday", when(in_range, is_holiday).otherwise(col("is_holiday"))
    ).drop("traded")


def is_complete_watchlist_entry() -> Column:
    """Return a predicate that is true when all required watchlist columns are non-null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_WATCHLIST_COLUMNS)
    )


def upsert_stocks(
    stocks: DataFrame, watchlist: DataFrame, new_id: Column, now: datetime
) -> DataFrame:
    """Upsert each symbol's latest complete watchlist entry into the stock dimension.

    An entry overwrites all descriptive columns, even if its sector is null. Stocks are never deleted, and
    existing stocks keep their id, active flag and creation time.
    """
    latest_entries = (
        watchlist.filter(is_complete_watchlist_entry())
        .groupBy(col("symbol").alias("ticker"))
        .agg(max_by(struct(*DESCRIPTIVE_COLUMNS), "entry_id").alias("entry"))
    )
    has_entry = col("entry").isNotNull()
    is_new = col("stock_id").isNull()
    return stocks.join(latest_entries, "ticker", "full").select(
        coalesce("stock_id", new_id).alias("stock_id"),
        "ticker",
        *(
            when(has_entry, col("entry")[name]).otherwise(col(name)).alias(name)
            for name in DESCRIPTIVE_COLUMNS
        ),
        when(is_new, True).otherwise(col("is_active")).alias("is_active"),
        when(is_new, timestamp_ntz_literal(now))
        .otherwise(col("created_at"))
        .alias("created_at"),
    )


def with_merge_outcome(
    merged: DataFrame, previous_stocks: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Add each stock's merge ``outcome``: 'inserted', 'updated', 'unchanged' or 'unlisted' (no complete entry)."""
    previous_attributes = previous_stocks.select(
        "ticker", struct(*DESCRIPTIVE_COLUMNS).alias("earlier")
    )
    watched_tickers = watchlist.filter(is_complete_watchlist_entry()).select(
        col("symbol").alias("ticker"), lit(True).alias("listed")
    )
    outcome = (
        when(col("earlier").isNull(), "inserted")
        .when(col("listed").isNull(), "unlisted")
        .when(col("earlier").eqNullSafe(struct(*DESCRIPTIVE_COLUMNS)), "unchanged")
        .otherwise("updated")
    )
    joined = merged.join(previous_attributes, "ticker", "left").join(
        watched_tickers.distinct(), "ticker", "left"
    )
    return joined.withColumn("outcome", outcome).drop("earlier", "listed")
