"""End-to-end workflows: job sequences triggered by a scheduler or an orchestrator."""

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebell.functions.dates import timestamp_ntz_literal
from closebell.operators.snapshot import get_top_performers
from closebell.plans.ingest import FeedReader, backfill, ingest_feed
from closebell.plans.maintenance import refresh_snapshot
from closebell.plans.monitoring import (
    AlertCallback,
    HealthReport,
    try_run_health_checks,
    enforce_quality_gate,
)
from closebell.plans.runs import Run
from closebell.plans.setup import set_up_warehouse
from closebell.schemas import SNAPSHOT_TABLE
from closebell.settings import MAX_JOB_DAYS
from closebell.sources.warehouse import Warehouse


def build_warehouse(
    warehouse: Warehouse, read_feed: FeedReader, watchlist: DataFrame, today: date
) -> Run:
    """Set up a warehouse and backfill the maximum allowed history."""
    set_up_warehouse(warehouse, watchlist, today)
    return backfill(warehouse, read_feed, watchlist, today, MAX_JOB_DAYS)


def ingest_then_report(
    warehouse: Warehouse, read_feed: FeedReader, watchlist: DataFrame, today: date
) -> DataFrame:
    """Run the daily ingest, enforce the quality gate and return the top performers from the stored snapshot.

    Any failure raises and skips the remaining steps.
    """
    run = ingest_feed(warehouse, read_feed, watchlist, today)
    run.raise_if_failed()
    enforce_quality_gate(warehouse)
    if not run.snapshot_refreshed:
        # Ingestion tolerates a stale snapshot, but a report built from it would be wrong.
        refresh_snapshot(warehouse, today)
    return get_top_performers(warehouse.read(SNAPSHOT_TABLE))


def ingest_then_check(
    warehouse: Warehouse,
    read_feed: FeedReader,
    watchlist: DataFrame,
    today: date,
    alert: AlertCallback | None = None,
) -> tuple[Run, HealthReport | None]:
    """Run the daily ingest, then the health checks regardless of its outcome. Neither step raises on failure."""
    run = ingest_feed(warehouse, read_feed, watchlist, today)
    return run, try_run_health_checks(warehouse, today, alert)


def backfill_daily_loads(
    warehouse: Warehouse,
    read_feed: FeedReader,
    watchlist: DataFrame,
    start_date: date,
    end_date: date,
) -> Iterator[tuple[date, Run]]:
    """Run the daily ingest for each weekday in an inclusive date range, using the feed as of the end of that day.

    Days are loaded lazily, so the caller can inspect the warehouse or stop between iterations.
    """
    for offset in range((end_date - start_date).days + 1):
        day = start_date + timedelta(days=offset)
        if day.isoweekday() <= 5:
            yield day, ingest_feed(
                warehouse, partial(_read_feed_as_of, read_feed, day), watchlist, day
            )


def _read_feed_as_of(read_feed: FeedReader, day: date) -> DataFrame:
    return read_feed().filter(
        col("landed_at") <= timestamp_ntz_literal(datetime.combine(day, time.max))
    )
