"""Bar ingestion: validate, quarantine, resolve keys, insert idempotently, refresh the snapshot and audit.

A run is a sequence of atomic writes. If it is interrupted at any point, the tables remain readable and the
next run inserts exactly the bars that are still missing.
"""

import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when

from closebell.functions.dates import (
    exchange_now,
    trailing_date_range,
    timestamp_ntz_literal,
)
from closebell.operators.audit import FAILED, PARTIAL, SUCCESS
from closebell.operators.loading import (
    select_fact_columns,
    deduplicate_deliveries,
    arrange_for_write,
    filter_new_bars,
)
from closebell.operators.quarantine import build_error_records, parse_quarantined_bars
from closebell.operators.star import resolve_keys, filter_resolved
from closebell.operators.validation import (
    split_by_error_type,
    validate,
    with_error_type,
    with_overflow_rejected,
)
from closebell.plans.maintenance import compact, update_snapshot
from closebell.plans.runs import Run, close_run, open_run
from closebell.schemas import BAR_KEY, SKIPPED_INPUT_TABLE
from closebell.settings import (
    BACKFILL_DAYS,
    LOOKBACK_DAYS,
    MAX_PARTS,
    validate_job_days,
)
from closebell.sources import feed_files
from closebell.sources.feed import (
    SkippedCounts,
    filter_by_date_range,
    create_tickers_df,
    filter_by_tickers,
    to_raw_bars,
    skipped_input,
    get_watchlist_tickers,
    fill_missing_feed_ids,
)
from closebell.sources.scratch import cached, materialize
from closebell.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

# Loads take a callable rather than a DataFrame, so each one refreshes the file listing inside its audited run.
FeedReader = Callable[[], DataFrame]


class Batch(NamedTuple):
    """Raw bars and the distinct tickers to load from them. If ``tickers`` is None, all bars are loaded.

    ``skipped`` counts the input that the source could not read. With ``reject_overflow``, a price that overflows the
    stored type is quarantined instead of failing the run.
    """

    raw: DataFrame
    tickers: DataFrame | None = None
    skipped: SkippedCounts = SkippedCounts()
    reject_overflow: bool = False


class _BatchStats(NamedTuple):
    """A batch's valid and unresolved row counts before deduplication, and its distinct date ids."""

    rows: int
    unresolved_rows: int
    date_ids: list[int]


def run_ingest(
    warehouse: Warehouse,
    read_batch: Callable[[], Batch],
    today: date,
    *,
    label: str | None = None,
    before_insert: Callable[[Run], None] | None = None,
) -> Run:
    """Load one batch as an audited run. Load errors are recorded and returned with status FAILED, not raised.

    ``read_batch`` is called after the run is opened, so source read failures are audited too.
    ``before_insert`` receives the run's counters after the rejects are logged, and can abort the load by raising.
    ``label`` is an idempotency key: reusing one resumes that run without repeating its completed writes.
    """
    run = open_run(warehouse, label)
    if run.status in (SUCCESS, PARTIAL):
        return run
    try:
        _load_batch(warehouse, read_batch(), run, before_insert)
    except Exception as error:
        run.status, run.error_message = FAILED, str(error)
        log.error(
            "run %d stopped: %s", run.run_id, run.error_message.partition("\n")[0]
        )
    else:
        run.status = PARTIAL if run.rows_rejected else SUCCESS
        run.error_message = None
        run.snapshot_refreshed = _run_best_effort(
            "refresh the snapshot", lambda: update_snapshot(warehouse, today)
        )
    close_run(warehouse, run)
    log.log(logging.WARNING if run.has_oddities() else logging.INFO, "%s", run)
    _run_best_effort("merge small files", lambda: compact(warehouse, MAX_PARTS))
    return run


def ingest_feed(
    warehouse: Warehouse,
    read_feed: FeedReader,
    watchlist: DataFrame,
    today: date,
    lookback_days: int = LOOKBACK_DAYS,
    tickers: Iterable[str] | None = None,
    *,
    before_insert: Callable[[Run], None] | None = None,
) -> Run:
    """Run the daily load over the last ``lookback_days`` for the whole watchlist, or only for ``tickers`` if given.

    Consecutive lookback windows overlap intentionally, so late-arriving bars are still picked up.
    """

    def read_batch() -> Batch:
        requested_tickers = (
            get_watchlist_tickers(watchlist)
            if tickers is None
            else create_tickers_df(warehouse.spark, tickers)
        )
        feed = read_feed()
        return Batch(
            filter_by_date_range(feed, *trailing_date_range(today, lookback_days)),
            requested_tickers,
            skipped_input(feed),
        )

    return run_ingest(warehouse, read_batch, today, before_insert=before_insert)


def backfill(
    warehouse: Warehouse,
    read_feed: FeedReader,
    watchlist: DataFrame,
    today: date,
    days: int = BACKFILL_DAYS,
) -> Run:
    """Backfill missing bars over the last ``days`` for the whole watchlist, and raise if the run fails."""
    validate_job_days(days, "a backfill")
    run = ingest_feed(warehouse, read_feed, watchlist, today, days)
    run.raise_if_failed()
    return run


def ingest_files(warehouse: Warehouse, files: DataFrame | str, today: date) -> Run:
    """Load text files from a DataFrame or a directory path. Unreadable files and malformed lines are quarantined."""

    def read_batch() -> Batch:
        input_files = (
            files
            if isinstance(files, DataFrame)
            else feed_files.read_folder(warehouse.spark, files)
        )
        skipped_line_text = when(col("reason").isNotNull(), col("line"))
        parsed_lines = materialize(
            feed_files.parse_lines(input_files).withColumn("line", skipped_line_text),
            "parsed-lines",
        )
        quarantine_skipped(warehouse, parsed_lines)
        skipped_counts = parsed_lines.agg(
            count_if(~col("readable")), count_if(~col("is_good"))
        ).first()
        log.log(
            logging.WARNING if any(skipped_counts) else logging.INFO,
            "skipped %d files and %d lines",
            *skipped_counts,
        )
        return Batch(
            to_raw_bars(feed_files.get_valid_records(parsed_lines)),
            skipped=SkippedCounts(*skipped_counts),
        )

    return run_ingest(warehouse, read_batch, today)


def quarantine_skipped(warehouse: Warehouse, parsed_lines: DataFrame) -> None:
    """Quarantine the skipped files and lines in ``parsed_lines``, excluding any recorded by an earlier run."""
    table = warehouse.table(SKIPPED_INPUT_TABLE)
    skipped_lines = feed_files.get_skipped_lines(parsed_lines).withColumn(
        "file_id", col("file_id").cast("string")
    )
    table.append(
        skipped_lines.join(table.read(), ["file_id", "line_number"], "left_anti"),
        uuid.uuid4().hex,
    )


def replay_quarantine(warehouse: Warehouse, max_move: float) -> int:
    """Insert quarantined bars that are valid under ``max_move`` and return the count. The error log is unchanged."""
    valid_bars = validate(
        parse_quarantined_bars(warehouse.read("error_log")), max_move
    ).clean
    inserted_count = load_validated_rows(
        warehouse, valid_bars, f"replay-{uuid.uuid4().hex}"
    )
    log.info("%d bars recovered from the error log", inserted_count)
    return inserted_count


def load_validated_rows(warehouse: Warehouse, valid_bars: DataFrame, label: str) -> int:
    """Insert the new bars in ``valid_bars`` without opening an audited run, and return the number inserted."""
    with cached(prepare_keyed_bars(warehouse, valid_bars)) as keyed:
        return insert_bars(
            warehouse, keyed, _compute_batch_stats(keyed).date_ids, label
        )


def prepare_keyed_bars(
    tables: Tables, valid_bars: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Keep the first valid delivery of each bar, filter to ``tickers`` if given, and add any matching dimension keys.

    Deduplication runs before any shuffle join, which limits skew to one row per ticker and date.
    """
    bars = deduplicate_deliveries(valid_bars)
    if tickers is not None:
        bars = bars.join(tickers, "ticker", "left_semi")
    return resolve_keys(bars, tables.stocks(), tables.calendar(), repeats=False)


def log_rejects(
    warehouse: Warehouse, rejects: DataFrame, run_id: int, label: str
) -> DataFrame:
    """Append all rejects to the error log, including duplicates, and return the rows as written."""
    error_table = warehouse.table("error_log")
    audit_columns = {
        "error_id": error_table.unused_ids("error_id"),
        "logged_at": timestamp_ntz_literal(exchange_now()),
    }
    # Rejects are a small fraction of each scan task's rows, so rebalance to avoid writing one tiny file per task.
    return error_table.append(
        build_error_records(rejects.hint("rebalance"), run_id).withColumns(
            audit_columns
        ),
        label,
    )


def insert_bars(
    warehouse: Warehouse, keyed: DataFrame, date_ids: Iterable[int], label: str
) -> int:
    """Append the resolved bars not yet stored and return the count. Existing keys are read only for ``date_ids``."""
    fact_table = warehouse.table("fact_prices")
    new_bars = arrange_for_write(
        filter_new_bars(filter_resolved(keyed), warehouse.facts(date_ids))
    )
    audit_columns = {
        "price_id": fact_table.unused_ids("price_id"),
        "created_at": timestamp_ntz_literal(exchange_now()),
    }
    return fact_table.append(
        select_fact_columns(new_bars, *BAR_KEY).withColumns(audit_columns), label
    ).count()


def _load_batch(
    warehouse: Warehouse,
    batch: Batch,
    run: Run,
    before_insert: Callable[[Run], None] | None,
) -> None:
    """Validate and write a batch, updating the run's counters. Caching ensures it is read and validated only once."""
    run.files_skipped, run.records_skipped = batch.skipped
    validated_bars = with_error_type(fill_missing_feed_ids(batch.raw.drop("landed_at")))
    with cached(
        with_overflow_rejected(validated_bars)
        if batch.reject_overflow
        else validated_bars
    ) as cached_bars:
        run.rows_without_id = cached_bars.filter("lacks_id").count()
        _write_batch(warehouse, cached_bars, batch.tickers, run, before_insert)


def _write_batch(
    warehouse: Warehouse,
    validated_bars: DataFrame,
    tickers: DataFrame | None,
    run: Run,
    before_insert: Callable[[Run], None] | None,
) -> None:
    valid_bars, rejects = split_by_error_type(validated_bars)
    if tickers is not None:
        run.tickers_fetched = tickers.count()
        rejects = filter_by_tickers(rejects, tickers)
    with cached(
        prepare_keyed_bars(warehouse, valid_bars, tickers)
    ) as keyed, ThreadPoolExecutor(max_workers=1) as pool:
        # Valid and rejected rows are independent, so their two Spark jobs run concurrently.
        stats_future = pool.submit(
            inheritable_thread_target(warehouse.spark)(_compute_batch_stats), keyed
        )
        logged_rejects = log_rejects(warehouse, rejects, run.run_id, run.label)
        run.rows_rejected = logged_rejects.count()
        stats = stats_future.result()
        run.rows_fetched = stats.rows + run.rows_rejected
        run.rows_unresolved = stats.unresolved_rows
        if tickers is None:
            run.tickers_fetched = (
                keyed.select("ticker")
                .union(logged_rejects.select("ticker"))
                .dropna()
                .distinct()
                .count()
            )
        if before_insert:
            before_insert(run)
        run.rows_inserted = insert_bars(warehouse, keyed, stats.date_ids, run.label)


def _compute_batch_stats(keyed: DataFrame) -> _BatchStats:
    delivered_rows = col("delivered_rows")
    is_unresolved = col("stock_id").isNull() | col("date_id").isNull()
    totals = keyed.agg(
        F.sum(delivered_rows),
        F.sum(when(is_unresolved, delivered_rows)),
        collect_set("date_id"),
    ).toDF(*_BatchStats._fields)
    return _BatchStats(*totals.fillna(0).first())


def _run_best_effort(description: str, step: Callable[[], object]) -> bool:
    """Run a maintenance step and return whether it succeeded.

    The bars are already committed at this point, so errors are logged instead of failing the run.
    """
    try:
        step()
    except Exception:
        log.warning("could not %s", description, exc_info=True)
        return False
    return True
