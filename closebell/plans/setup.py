"""Warehouse setup. Every step is idempotent: rerunning it does not change existing rows or ids."""

import logging
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from closebell.functions.dates import exchange_now
from closebell.operators.dimensions import (
    is_complete_watchlist_entry,
    upsert_stocks,
    build_missing_calendar_rows,
)
from closebell.plans.maintenance import refresh_snapshot
from closebell.plans.views import publish_views
from closebell.schemas import CORE_TABLES
from closebell.settings import CALENDAR_END, CALENDAR_START
from closebell.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """Counts of symbols upserted into the stock dimension and of rejected watchlist entries."""

    merged: int
    refused: int


def set_up_warehouse(
    warehouse: Warehouse, watchlist: DataFrame, today: date
) -> MergeCounts:
    """Create any missing tables, populate both dimensions, refresh the snapshot and publish the SQL views.

    The calendar covers at least the rest of the current year, because bars outside its range cannot be loaded.
    """
    for name in CORE_TABLES:
        warehouse.table(name).create()
    extend_calendar(
        warehouse, CALENDAR_START, max(CALENDAR_END, date(today.year, 12, 31))
    )
    counts = merge_watchlist(warehouse, watchlist)
    refresh_snapshot(warehouse, today)
    publish_views(warehouse, today)
    return counts


def extend_calendar(
    warehouse: Warehouse, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Append any missing dates from ``start`` to ``end`` to the date dimension, and return the rows as written."""
    calendar_table = warehouse.table("dim_date")
    first_id = calendar_table.highest("date_id") + 1
    missing_dates = build_missing_calendar_rows(
        calendar_table.read(), start, end, first_id
    )
    return calendar_table.append(missing_dates, f"{start}-to-{end}-from-id-{first_id}")


def ensure_calendar_coverage(warehouse: Warehouse, today: date) -> None:
    """Extend the calendar to year end if it stops before ``today``. Otherwise loads would drop all later bars."""
    if warehouse.calendar().filter(col("full_date") >= today).isEmpty():
        extend_calendar(warehouse, CALENDAR_START, date(today.year, 12, 31))


def merge_watchlist(warehouse: Warehouse, watchlist: DataFrame) -> MergeCounts:
    """Upsert the watchlist into the stock dimension. Incomplete entries are rejected and counted."""
    stock_table = warehouse.table("dim_stock")
    stock_table.replace(
        upsert_stocks(
            stock_table.read(),
            watchlist,
            stock_table.unused_ids("stock_id"),
            exchange_now(),
        ),
        "watchlist",
    )
    is_complete = is_complete_watchlist_entry()
    accepted_symbol = when(is_complete, col("symbol"))
    counts = MergeCounts(
        *watchlist.agg(count_distinct(accepted_symbol), count_if(~is_complete)).first()
    )
    log.log(
        logging.WARNING if counts.refused else logging.INFO,
        "%d symbols merged, %d entries refused",
        *counts,
    )
    return counts


def count_table_rows(
    tables: Tables, table_names: tuple[str, ...] = CORE_TABLES
) -> DataFrame:
    """Return the ``row_count`` of each table in ``table_names``."""
    counts = (
        tables.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in table_names
    )
    return reduce(DataFrame.unionByName, counts)
