"""Warehouse health checks, alerting and quality gate enforcement."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from closebell.operators import quality
from closebell.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from closebell.schemas import MISSING_TICKERS_TABLE
from closebell.sources.scratch import materialize, workspace
from closebell.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

AlertCallback = Callable[[str], None]


class GateClosed(RuntimeError):
    """Raised when the warehouse fails the quality gate and downstream jobs must not run."""


class QualityFindings(NamedTuple):
    """Check results (one row per check) and the ``ticker`` of each active stock with no bars."""

    checks: DataFrame
    missing: DataFrame


@dataclass(frozen=True)
class HealthReport:
    """Results of the six health checks and all ``missing`` tickers. ``str()`` gives a human-readable report."""

    worst_status: str
    ok: bool
    failed_checks: str
    exit_code: int
    checks: list[Row]
    missing: DataFrame

    def __str__(self) -> str:
        failure_suffix = "" if self.ok else f" (failed: {self.failed_checks})"
        lines = (
            f"{check.status}  {check.name:<13} {check.detail}" for check in self.checks
        )
        return "\n".join(
            [f"Warehouse health: {self.worst_status}{failure_suffix}", *lines]
        )


def coverage(tables: Tables) -> DataFrame:
    """Compute the per-stock coverage statistics used by the health checks."""
    return quality.compute_stock_coverage(
        tables.facts(), tables.stocks(), tables.calendar()
    )


def health_checks(
    tables: Tables,
    today: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    store: Callable[[DataFrame], DataFrame] = lambda df: materialize(df, "coverage"),
) -> QualityFindings:
    """Evaluate the six checks on the current tables and list the missing tickers, scanning the fact table once."""
    stock_coverage = store(coverage(tables))
    checks = quality.build_quality_report(
        stock_coverage, tables.read("error_log"), today, thresholds
    )
    return QualityFindings(checks, stock_coverage.select("ticker").dropna())


def run_health_checks(
    tables: Tables,
    today: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    alert: AlertCallback | None = None,
) -> HealthReport:
    """Run the checks and log the report. On FAIL, also send its text to ``alert``; alert errors are only logged.

    If ``tables`` is a warehouse, its ``missing_tickers`` table is overwritten with the latest missing stocks.
    """
    with workspace(tables.spark, "health") as store:
        checks, missing = health_checks(tables, today, thresholds, store)
        report = HealthReport(
            **quality.summarize_report(checks).first().asDict(),
            missing=_persist_missing_stocks(tables, missing, today),
        )
    log.log(logging.INFO if report.ok else logging.WARNING, "%s", report)
    if alert and not report.ok:
        try:
            alert(str(report))
        except Exception:
            log.exception("the alert could not be sent")
    return report


def try_run_health_checks(
    tables: Tables, today: date, alert: AlertCallback | None = None
) -> HealthReport | None:
    """Call :func:`run_health_checks`, logging any exception and returning None so the calling job can continue."""
    try:
        return run_health_checks(tables, today, alert=alert)
    except Exception:
        log.exception("the health checks could not run")
        return None


def enforce_quality_gate(tables: Tables) -> Row:
    """Return the quality gate result if it passes, or raise :class:`GateClosed` to block downstream jobs."""
    result = quality.evaluate_quality_gate(
        tables.read("ingest_runs"), tables.facts()
    ).first()
    if not result.passed:
        raise GateClosed(f"downstream work is blocked: {result.reason}")
    return result


def _persist_missing_stocks(
    tables: Tables, missing: DataFrame, today: date
) -> DataFrame:
    if not isinstance(tables, Warehouse):
        return materialize(missing, "missing")
    tables.table(MISSING_TICKERS_TABLE).replace(
        missing, f"{today}-{uuid.uuid4().hex[:8]}"
    )
    return tables.read(MISSING_TICKERS_TABLE)
