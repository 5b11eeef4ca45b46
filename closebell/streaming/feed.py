"""Streaming jobs that consume feed deliveries."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from closebell.functions.dates import date_to_event_time, exchange_now
from closebell.operators.joins import join_skewed
from closebell.operators.loading import deduplicate_deliveries, filter_valid_deliveries
from closebell.operators.quality import PASS, WARN
from closebell.operators.validation import ERROR_TYPES, with_error_type
from closebell.operators.volume import filter_spikes
from closebell.plans.ingest import Batch, run_ingest
from closebell.plans.monitoring import AlertCallback, try_run_health_checks
from closebell.plans.setup import ensure_calendar_coverage
from closebell.schemas import BAR_KEY, DATE, DOUBLE, LONG, STRING, make_schema
from closebell.settings import ERROR_WARN_ROWS, LOOKBACK_DAYS
from closebell.sources.feed import to_raw_bars
from closebell.sources.scratch import cached
from closebell.sources.stored_table import StoredTable
from closebell.sources.warehouse import Warehouse
from closebell.streaming.job import StreamJob, compact_small_files

ON_TIME_BARS_SCHEMA = make_schema(
    ticker=STRING,
    trade_date=DATE,
    feed_id=LONG,
    **dict.fromkeys(("open", "high", "low", "close", "prev_close", "vwap"), DOUBLE),
    volume=LONG,
)
REJECT_COUNTS_SCHEMA = make_schema(
    window_start=DATE,
    total_rows=LONG,
    **{rule.lower(): LONG for rule in ERROR_TYPES},
    status=STRING,
)
VOLUME_ALERTS_SCHEMA = make_schema(
    ticker=STRING, trade_date=DATE, feed_id=LONG, volume=LONG, z_score=DOUBLE
)


def build_ingest_job(
    feed_df: DataFrame,
    warehouse: Warehouse,
    get_today: Callable[[], date] = lambda: exchange_now().date(),
    alert: AlertCallback | None = None,
    *,
    extend_calendar: bool = False,
) -> StreamJob:
    """Build a job that ingests each micro-batch as one audited run, regardless of bar age, then runs health checks.

    Bad rows never fail the query: rows with overflowing prices are quarantined, and failed checks are only reported.
    Any other load failure, such as an outage, does fail it, so that a restart retries the batch under the same
    run id without data loss. With ``extend_calendar``, the calendar is extended when ``get_today`` reaches a new year.
    """

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        run_date = get_today()
        if extend_calendar:
            ensure_calendar_coverage(warehouse, run_date)
        run_ingest(
            warehouse,
            lambda: Batch(batch_df, reject_overflow=True),
            run_date,
            label=label,
        ).raise_if_failed()
        try_run_health_checks(warehouse, run_date, alert)

    return StreamJob(to_raw_bars(feed_df).drop("landed_at"), ingest_batch)


def build_dedup_job(
    feed_df: DataFrame, target: StoredTable, lookback_days: int = LOOKBACK_DAYS
) -> StreamJob:
    """Build a job that appends each bar's first valid delivery within the lookback window as soon as it arrives.

    Rows outside the window are filtered out before the watermark, so a bad date cannot advance it. A trade date's state
    is evicted once no delivery for it can be on time. ``dropDuplicates`` would keep an arbitrary row within a batch and
    shuffle every duplicate, so an aggregation is used to keep the earliest row and the timestamp of its batch.
    """
    delay_days = datediff(col("landed_at").cast("date"), "trade_date")
    first_deliveries_df = (
        filter_valid_deliveries(to_raw_bars(feed_df))
        .filter(delay_days.between(0, lookback_days))
        .withColumns(
            {
                "traded": date_to_event_time(col("trade_date")),
                "batch_time": current_timestamp(),
            }
        )
        .withWatermark("traded", f"{lookback_days + 1} days")
        .groupBy("ticker", "traded")
        .agg(
            F.min(struct("landed_at", *ON_TIME_BARS_SCHEMA.names[1:])).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    new_bars_df = first_deliveries_df.filter(
        col("first_batch") == col("last_batch")
    ).select("ticker", "first.*")
    return StreamJob(new_bars_df, target.append, "update", stateful=True)


def build_reject_counts_job(
    feed_df: DataFrame,
    target: StoredTable,
    window_days: int = 7,
    warn_rows: int = ERROR_WARN_ROWS,
) -> StreamJob:
    """Build a job that maintains row counts and per-rule reject counts over ``window_days`` windows that slide daily.

    Windows start at midnight. The state is one row of counters per landing date, and windows are rolled up from those,
    so each feed row is aggregated once rather than once per window. Late data is never dropped.
    """
    reject_counts = {
        rule.lower(): count_if(col("error_type") == rule) for rule in ERROR_TYPES
    }
    daily_counts_df = (
        with_error_type(to_raw_bars(feed_df))
        .groupBy(col("landed_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("total_rows"),
            *(count.alias(name) for name, count in reject_counts.items()),
        )
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        window_starts = explode(sequence(date_sub("day", window_days - 1), "day"))
        window_counts_df = (
            batch_df.withColumn("window_start", window_starts)
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in ("total_rows", *reject_counts)))
        )
        total_rejects = sum(col(name) for name in reject_counts)
        target.replace(
            window_counts_df.withColumn(
                "status", when(total_rejects > warn_rows, WARN).otherwise(PASS)
            ),
            label,
        )

    return StreamJob(daily_counts_df, write_batch, "complete", stateful=True)


def build_volume_alerts_job(
    feed_df: DataFrame, baselines_df: DataFrame, target: StoredTable, as_of: date
) -> StreamJob:
    """Build a job that appends one alert per bar up to ``as_of`` whose volume spikes above its ticker's static baseline.

    A bar of any age can trigger an alert, so state could never be evicted from a state store. Instead, each batch is
    deduplicated against the stored alerts, reading only those within its own date range.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        spikes_df = filter_spikes(
            join_skewed(batch_df, baselines_df, ["ticker"], spread_by="feed_id")
        )
        with cached(
            deduplicate_deliveries(spikes_df, ["feed_id", "volume", "z_score"])
        ) as alerts_df:
            min_date, max_date = alerts_df.agg(
                F.min("trade_date"), F.max("trade_date")
            ).first()
            existing_df = target.read().filter(
                col("trade_date").between(lit(min_date), lit(max_date))
            )
            target.append(
                alerts_df.join(existing_df, list(BAR_KEY), "left_anti"), label
            )
        compact_small_files(target, "trade_date", "ticker")

    valid_df = filter_valid_deliveries(to_raw_bars(feed_df)).filter(
        col("trade_date") <= as_of
    )
    return StreamJob(valid_df.select(*BAR_KEY, "feed_id", "volume"), write_batch)
