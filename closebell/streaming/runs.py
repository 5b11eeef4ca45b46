"""Monitor ingest runs and flag those that do not report completion within a timeout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from closebell.functions.dates import to_event_time
from closebell.operators.audit import RUNNING
from closebell.schemas import LONG, STRING, TIMESTAMP, make_schema
from closebell.sources.stored_table import StoredTable
from closebell.streaming.job import StreamJob, compact_small_files

RUN_EVENTS_SCHEMA = make_schema(
    run_id=LONG,
    run_timestamp=TIMESTAMP,
    report_id=LONG,
    reported_at=TIMESTAMP,
    reported_status=STRING,
)


def get_run_outcomes(events_df: DataFrame) -> DataFrame:
    """Return one row per monitored run with its earliest on-time report. Runs without one are flagged ``overdue``."""
    report = when(
        col("report_id").isNotNull(),
        struct("reported_at", "report_id", "reported_status"),
    )
    first_reports_df = events_df.groupBy("run_id", "run_timestamp").agg(
        F.min(report).alias("first")
    )
    return first_reports_df.select("*", "first.*").select(
        *RUN_EVENTS_SCHEMA.names, col("first").isNull().alias("overdue")
    )


def build_run_monitor_job(
    runs_df: DataFrame,
    reports_df: DataFrame,
    target: StoredTable,
    timeout_minutes: int = 60,
    num_salts: int = 32,
) -> StreamJob:
    """Build a job that appends each RUNNING run and its reports within ``timeout_minutes``, for :func:`get_run_outcomes`.

    Both streams must be in event-time order. They are joined with watermarks, so old runs and reports are evicted
    from state. An outer join would emit an unreported run only after the watermark passes it, so every run is
    also emitted immediately, and a later match appends a row that supersedes it. The join key is salted with
    ``num_salts`` values to avoid skew when one run has many reports.
    """
    timeout = f"{timeout_minutes} minutes"
    running_df = runs_df.filter(col("status") == RUNNING).select(
        "run_id", "run_timestamp"
    )
    salted_runs_df = (
        running_df.withColumn("opened", to_event_time(col("run_timestamp")))
        .withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
        .withWatermark("opened", timeout)
    )
    # Make the salt non-nullable; otherwise the state schema would differ between batches with and without reports.
    salt = coalesce(
        pmod(F.hash("report_id", spark_partition_id()), lit(num_salts)), lit(0)
    )
    salted_reports_df = (
        reports_df.filter(col("run_id").isNotNull())
        .select(
            "run_id", "report_id", "reported_at", col("status").alias("reported_status")
        )
        .withColumn("closed", to_event_time(col("reported_at")))
        .withColumn("lane", salt)
        .withWatermark("closed", timeout)
    )
    within_timeout = col("closed").between(
        col("opened"), col("opened") + expr(f"INTERVAL {timeout}")
    )
    matched_df = (
        salted_runs_df.join(salted_reports_df, ["run_id", "lane"])
        .filter(within_timeout)
        .drop("lane", "opened", "closed")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        target.append(get_run_outcomes(batch_df), label)
        compact_small_files(target, "run_id")

    return StreamJob(
        matched_df.unionByName(running_df, allowMissingColumns=True),
        write_batch,
        stateful=True,
    )
