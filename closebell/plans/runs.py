"""Ingest run tracking and updates to the ``ingest_runs`` audit table."""

import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from closebell.functions.dates import exchange_now, timestamp_ntz_literal
from closebell.operators.audit import FAILED, RUNNING, merge_reports
from closebell.schemas import RUN_COMPLETION_COLUMNS
from closebell.sources.warehouse import Warehouse


class IngestFailed(RuntimeError):
    """Raised by jobs that must abort after a FAILED run. The run is already recorded in the audit table."""

    def __init__(self, run: "Run"):
        super().__init__(f"run {run.run_id} failed: {run.error_message}")
        self.run = run


@dataclass
class Run:
    """Status and metrics of one ingest run. All of its writes are tagged with its ``label``."""

    label: str
    run_id: int
    run_timestamp: datetime
    status: str = RUNNING
    tickers_fetched: int = 0
    rows_fetched: int = 0
    rows_inserted: int = 0
    rows_rejected: int = 0
    rows_unresolved: int = 0
    rows_without_id: int = 0
    files_skipped: int = 0
    records_skipped: int = 0
    snapshot_refreshed: bool = False
    duration_seconds: float | None = None
    error_message: str | None = None
    started: float = field(default_factory=time.monotonic, repr=False)

    def has_oddities(self) -> bool:
        """Return whether any input was dropped or repaired without being recorded in the error log."""
        return any(
            (
                self.rows_unresolved,
                self.rows_without_id,
                self.files_skipped,
                self.records_skipped,
            )
        )

    def raise_if_failed(self) -> None:
        """Raise :class:`IngestFailed` if the status is FAILED."""
        if self.status == FAILED:
            raise IngestFailed(self)

    def __str__(self) -> str:
        return (
            f"run {self.run_id} {self.status}: {self.rows_fetched} rows fetched, {self.rows_inserted} inserted, "
            f"{self.rows_rejected} rejected, {self.rows_unresolved} unresolved, {self.rows_without_id} without an id; "
            f"{self.files_skipped} files and {self.records_skipped} records skipped; in {self.duration_seconds} s"
        )


def open_run(warehouse: Warehouse, label: str | None = None) -> Run:
    """Insert a RUNNING audit row with the next run id, or return the existing run if ``label`` was already used."""
    audit_table = warehouse.table("ingest_runs")
    if label and (labelled_rows := audit_table.read_labelled(label)) is not None:
        existing_run = (
            audit_table.read()
            .filter(col("run_id") == labelled_rows.first().run_id)
            .first()
            .asDict()
        )
        return Run(
            label,
            **{
                name: value for name, value in existing_run.items() if value is not None
            },
        )
    run_id = audit_table.highest("run_id") + 1
    # Run ids are reused if the audit table is truncated, so the id alone is not a unique label.
    run = Run(label or f"run-{run_id}-{uuid.uuid4().hex[:12]}", run_id, exchange_now())
    audit_table.append(_build_audit_row(warehouse, run, {"status": RUNNING}), run.label)
    return run


def close_run(warehouse: Warehouse, run: Run) -> None:
    """Update the run's RUNNING audit row with its final status and metrics."""
    run.duration_seconds = round(time.monotonic() - run.started, 2)
    warehouse.table("ingest_runs").amend(
        _build_audit_row(warehouse, run, vars(run)), ["run_id"], run.label
    )


def merge_run_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Merge run completion reports into the audit table."""
    audit_table = warehouse.table("ingest_runs")
    audit_table.replace(
        merge_reports(audit_table.read(), reports, audit_table.highest("run_id") + 1),
        "reports",
    )


def _build_audit_row(
    warehouse: Warehouse, run: Run, completion_values: dict
) -> DataFrame:
    return warehouse.spark.range(1, numPartitions=1).select(
        lit(run.run_id).alias("run_id"),
        timestamp_ntz_literal(run.run_timestamp).alias("run_timestamp"),
        *(
            lit(completion_values.get(name)).cast(data_type).alias(name)
            for name, data_type in RUN_COMPLETION_COLUMNS.items()
        ),
    )
