"""Merge late-arriving reports into the audit trail of ingest runs, and summarize it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
)

from closebell.operators.ranking import compute_exact_median, with_preceding_weight_sum
from closebell.schemas import RUN_COMPLETION_COLUMNS

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"

_STATUS_COUNTS = {
    "succeeded": SUCCESS,
    "partial_runs": PARTIAL,
    "failed": FAILED,
    "still_running": RUNNING,
}
_ROW_COUNTERS = ("rows_fetched", "rows_inserted", "rows_rejected")


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the run with the highest id, or an empty DataFrame if there are no runs."""
    return runs.orderBy(desc("run_id")).limit(1)


def merge_reports(runs: DataFrame, reports: DataFrame, next_run_id: int) -> DataFrame:
    """Upsert completion reports into the audit trail, keeping one row per run.

    An existing run takes all completion columns from its latest report. Reports without a run id are inserted as new
    runs, numbered from ``next_run_id`` in report order. Reports with an unknown run id are ignored.
    """
    latest_reports = (
        reports.filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            max_by(
                struct(*RUN_COMPLETION_COLUMNS), struct("reported_at", "report_id")
            ).alias("report")
        )
    )
    updated_runs = (
        runs.join(latest_reports, "run_id", "left")
        .withColumn("closing", coalesce("report", struct(*RUN_COMPLETION_COLUMNS)))
        .select("run_id", "run_timestamp", "closing.*")
    )
    orphan_reports = with_preceding_weight_sum(
        reports.filter(col("run_id").isNull()).distinct(), [col("report_id")], lit(1)
    )
    new_runs = orphan_reports.select(
        (col("weight_before") + next_run_id).alias("run_id"),
        col("reported_at").alias("run_timestamp"),
        *RUN_COMPLETION_COLUMNS,
    )
    return updated_runs.unionByName(new_runs)


def reconcile_errors(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Find runs whose rejected row count does not match the error log, and errors with no matching run."""
    error_counts = errors.groupBy("run_id").agg(count("*").alias("logged_errors"))
    audited_runs = runs.select(
        "run_id", "status", "rows_rejected", lit(True).alias("audited")
    )
    finding = (
        when(col("run_id").isNull(), "unlinked")
        .when(col("audited").isNull(), "unknown_run")
        .when(col("rows_rejected").isNull() & (col("logged_errors") > 0), "uncounted")
        .when(col("rows_rejected") != col("logged_errors"), "mismatch")
    )
    return (
        audited_runs.join(error_counts, "run_id", "full")
        .fillna({"logged_errors": 0})
        .select(
            "run_id",
            finding.alias("finding"),
            "status",
            "rows_rejected",
            "logged_errors",
        )
        .filter(col("finding").isNotNull())
    )


def summarize_weekly_health(runs: DataFrame) -> DataFrame:
    """Aggregate runs by week into status counts, row counts, rejection rate and exact median duration."""
    weekly = runs.withColumn(
        "week_start", trunc(col("run_timestamp").cast("date"), "week")
    )
    totals = weekly.groupBy("week_start").agg(
        count("*").alias("runs"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in _STATUS_COUNTS.items()
        ),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _ROW_COUNTERS),
    )
    medians = compute_exact_median(
        weekly, "week_start", "duration_seconds"
    ).withColumnRenamed("median", "median_seconds")
    reject_pct = try_divide(col("rows_rejected") * 100.0, "rows_fetched")
    return totals.withColumn("reject_pct", reject_pct).join(
        medians, "week_start", "left"
    )
