"""Table maintenance. Each step writes a new table version, so an interrupted step leaves the table unchanged."""

import logging
import re
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from closebell.operators.dimensions import count_bars_per_day, with_holiday_flag
from closebell.operators.loading import arrange_for_write
from closebell.operators.quarantine import is_expired
from closebell.operators.snapshot import (
    STOCK_ATTRIBUTES,
    join_measures_to_stocks,
    extract_latest_bars,
    compute_stock_measures,
    build_stock_snapshot,
)
from closebell.operators.splits import compute_split_adjusted_bars
from closebell.operators.star import join_calendar
from closebell.schemas import ADJUSTED_PRICES_TABLE, SKIPPED_INPUT_TABLE, SNAPSHOT_TABLE
from closebell.settings import ERROR_RETENTION_DAYS, YEAR_DAYS, validate_job_days
from closebell.sources.feed import to_raw_bars
from closebell.sources.scratch import materialize
from closebell.sources.stored_table import TARGET_FILE_BYTES
from closebell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A snapshot label encodes the as-of date and the sequence number of the last fact table write it includes.
_SNAPSHOT_LABEL_PATTERN = re.compile(r"(?P<as_of>[\d-]+)-after-(?P<write>\d+)")


class CompactionStats(NamedTuple):
    """A table's file and row counts before and after compaction."""

    table_name: str
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def refresh_snapshot(warehouse: Warehouse, today: date) -> None:
    """Recompute the per-stock snapshot from all bars and overwrite the existing one."""
    _write_snapshot(
        warehouse,
        build_stock_snapshot(warehouse.bars(), warehouse.stocks(), today),
        today,
    )


def update_snapshot(warehouse: Warehouse, today: date) -> None:
    """Update the snapshot incrementally, matching :func:`refresh_snapshot` without rescanning bars over a year old.

    Of those older bars, only each stock's latest is needed, and it is either in the stored snapshot or was appended
    since. If the snapshot is already as of ``today``, only stocks with new bars are recomputed. Falls back to a full
    refresh if there is no usable snapshot or the appended bars cannot be determined.
    """
    label_match = _SNAPSHOT_LABEL_PATTERN.fullmatch(
        warehouse.table(SNAPSHOT_TABLE).last_write()[1]
    )
    new_facts = label_match and warehouse.table("fact_prices").read_since(
        int(label_match["write"])
    )
    if new_facts is None or (as_of := date.fromisoformat(label_match["as_of"])) > today:
        refresh_snapshot(warehouse, today)
        return
    stocks = warehouse.stocks()
    start_date = min(as_of, today - timedelta(days=YEAR_DAYS))
    stored_measures = (
        stocks.select("stock_id", "ticker")
        .join(warehouse.read(SNAPSHOT_TABLE), "ticker")
        .drop(*STOCK_ATTRIBUTES)
    )
    candidate_bars = extract_latest_bars(stored_measures).unionByName(
        join_calendar(new_facts, warehouse.calendar()), allowMissingColumns=True
    )
    bars = warehouse.bars_between(start_date, today).unionByName(
        candidate_bars.filter(col("trade_date") < start_date)
    )
    if as_of == today:
        changed_stock_ids = new_facts.select("stock_id").distinct()
        updated_measures = compute_stock_measures(
            bars.join(changed_stock_ids, "stock_id", "left_semi"), today
        )
        measures = stored_measures.join(
            changed_stock_ids, "stock_id", "left_anti"
        ).unionByName(updated_measures)
    else:
        measures = compute_stock_measures(bars, today)
    _write_snapshot(warehouse, join_measures_to_stocks(measures, stocks), today)


def _write_snapshot(warehouse: Warehouse, snapshot: DataFrame, today: date) -> None:
    last_write_number, _ = warehouse.table("fact_prices").last_write()
    warehouse.table(SNAPSHOT_TABLE).replace(
        snapshot, f"{today}-after-{last_write_number}"
    )


def purge_errors(
    warehouse: Warehouse, now: datetime, retention_days: int = ERROR_RETENTION_DAYS
) -> int:
    """Delete errors logged more than ``retention_days`` before ``now`` and return the number deleted."""
    validate_job_days(retention_days, "the retention period")
    table = warehouse.table("error_log")
    errors = table.read()
    expired = is_expired(now - timedelta(days=retention_days))
    deleted_count = errors.filter(expired).count()
    if deleted_count:
        table.replace(errors.filter(~expired), "purge")
    log.info("%d errors older than %d days deleted", deleted_count, retention_days)
    return deleted_count


def run_maintenance(
    warehouse: Warehouse, now: datetime, retention_days: int = ERROR_RETENTION_DAYS
) -> int:
    """Refresh the snapshot, then purge expired errors and return the number deleted."""
    validate_job_days(retention_days, "the retention period")
    refresh_snapshot(warehouse, now.date())
    return purge_errors(warehouse, now, retention_days)


def compact(
    warehouse: Warehouse, max_parts: int = 0, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionStats]:
    """Compact small files in each table that loads append to, if it has more than ``max_parts`` parts."""

    def cluster_by_month_and_stock(facts: DataFrame) -> DataFrame:
        date_lookup = warehouse.calendar().select(
            "date_id", col("full_date").alias("trade_date")
        )
        facts_with_ticker = facts.join(
            warehouse.stocks().select("stock_id", "ticker"), "stock_id", "left"
        )
        return arrange_for_write(
            facts_with_ticker.join(broadcast(date_lookup), "date_id", "left")
        )

    layouts = {
        "fact_prices": cluster_by_month_and_stock,
        "error_log": lambda errors: errors.orderBy("logged_at", "error_id"),
        "ingest_runs": lambda runs: runs.orderBy("run_id"),
        SKIPPED_INPUT_TABLE: lambda skipped_lines: skipped_lines.orderBy(
            "file_id", "line_number"
        ),
    }
    stats = []
    for name, apply_layout in layouts.items():
        table = warehouse.table(name)
        if table.part_count() > max_parts:
            files_before = len(table.files())
            rows_before = table.read().count()
            table.compact(apply_layout, target_bytes)
            stats.append(
                CompactionStats(
                    name,
                    files_before,
                    len(table.files()),
                    rows_before,
                    table.read().count(),
                )
            )
            log.info("%s: %d files became %d, and %d rows %d", *stats[-1])
    return stats


def mark_holidays(warehouse: Warehouse) -> DataFrame:
    """Flag weekdays with no trading as holidays in the date dimension, and return the daily bar counts used."""
    daily_bar_counts = materialize(count_bars_per_day(warehouse.facts()), "traded-days")
    warehouse.table("dim_date").replace(
        with_holiday_flag(warehouse.calendar(), daily_bar_counts), "holidays"
    )
    return daily_bar_counts


def adjust_for_splits(warehouse: Warehouse, feed: DataFrame) -> None:
    """Recompute and overwrite the split-adjusted price history. The fact table is not modified."""
    adjusted_bars = compute_split_adjusted_bars(
        warehouse.bars(), warehouse.stocks(), to_raw_bars(feed)
    )
    warehouse.table(ADJUSTED_PRICES_TABLE).replace(adjusted_bars, "splits")
