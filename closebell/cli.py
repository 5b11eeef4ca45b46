"""The command line: ``python -m closebell WAREHOUSE COMMAND``, or the same arguments to spark-submit.

A command ends with exit code 1 if the warehouse is not set up, its run FAILED, the gate is closed or, for
``check``, any check fails.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell import settings
from closebell.api import MarketDataClient
from closebell.functions.dates import exchange_now, trailing_date_range
from closebell.operators.quality import Thresholds
from closebell.plans import ingest, maintenance, monitoring, setup, views, workflows
from closebell.plans.runs import IngestFailed, Run, merge_run_reports
from closebell.schemas import (
    CORE_TABLES,
    DERIVED_SCHEMAS,
    PRICE_FEED,
    RUN_REPORTS,
    WATCHLIST,
)
from closebell.session import build_session
from closebell.sources.export import export_json, to_json_lines
from closebell.sources.feed import FEED_FORMATS, read_feed
from closebell.sources.stored_table import TARGET_FILE_BYTES
from closebell.sources.warehouse import Warehouse
from closebell.streaming import feed as feed_streams
from closebell.streaming.job import read_landing_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    try:
        return (
            args.command(Warehouse(spark or build_session(), args.warehouse), args) or 0
        )
    except (IngestFailed, monitoring.GateClosed, FileNotFoundError) as failure:
        log.error("%s", failure)
        return 1


def _setup(warehouse: Warehouse, args: Arguments) -> None:
    """Create or complete the warehouse."""
    setup.set_up_warehouse(warehouse, _read_watchlist(warehouse, args), args.today)
    _print_json_lines(setup.count_table_rows(warehouse))


def _ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Load the last days of the feed."""
    _finish_run(
        ingest.ingest_feed(
            warehouse, *_prepare_load(warehouse, args), args.days, args.tickers
        )
    )


def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Fill the gaps of a longer stretch of history."""
    _finish_run(ingest.backfill(warehouse, *_prepare_load(warehouse, args), args.days))


def _ingest_files(warehouse: Warehouse, args: Arguments) -> None:
    """Load a folder of delivered text files."""
    setup.ensure_calendar_coverage(warehouse, args.today)
    _finish_run(ingest.ingest_files(warehouse, args.folder, args.today))


def _ingest_and_report(warehouse: Warehouse, args: Arguments) -> None:
    """Load, pass the gate and print the leaders."""
    _print_json_lines(
        workflows.ingest_then_report(warehouse, *_prepare_load(warehouse, args))
    )


def _ingest_and_check(warehouse: Warehouse, args: Arguments) -> None:
    """Load and print the health report; a failed check does not fail the command."""
    run, report = workflows.ingest_then_check(
        warehouse, *_prepare_load(warehouse, args)
    )
    _print_health(report)
    _finish_run(run)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Load feed files as they land. The day starts as --today and moves on with the clock."""
    behind = exchange_now().date() - args.today
    landing = read_landing_stream(warehouse.spark, args.landing, PRICE_FEED)
    job = feed_streams.build_ingest_job(
        landing, warehouse, lambda: exchange_now().date() - behind, extend_calendar=True
    )
    job.start(args.checkpoint, args.every).awaitTermination()


def _check(warehouse: Warehouse, args: Arguments) -> int:
    """Run the six health checks."""
    limits = Thresholds(args.max_staleness_days, args.min_rows, args.error_warn_rows)
    report = monitoring.run_health_checks(warehouse, args.today, limits)
    _print_health(report)
    return report.exit_code


def _gate(warehouse: Warehouse, args: Arguments) -> None:
    """Fail unless downstream work may start."""
    print(monitoring.enforce_quality_gate(warehouse))


def _maintain(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the snapshot and purge old errors."""
    now = datetime.combine(args.today, exchange_now().time())
    print(
        f"{maintenance.run_maintenance(warehouse, now, args.retention_days)} errors deleted"
    )


def _replay_errors(warehouse: Warehouse, args: Arguments) -> None:
    """Load the quarantined bars that pass under a wider limit on the daily move."""
    recovered = ingest.replay_quarantine(warehouse, args.max_move)
    if recovered:
        maintenance.refresh_snapshot(warehouse, args.today)
    print(f"{recovered} bars recovered")


def _merge_reports(warehouse: Warehouse, args: Arguments) -> None:
    """Merge late closing reports into the audit trail."""
    merge_run_reports(
        warehouse, warehouse.spark.read.schema(RUN_REPORTS).parquet(args.reports)
    )


def _mark_holidays(warehouse: Warehouse, args: Arguments) -> None:
    """Flag the weekdays on which nothing traded."""
    maintenance.mark_holidays(warehouse)


def _adjust_splits(warehouse: Warehouse, args: Arguments) -> None:
    """Store the price history adjusted for the splits that the feed confirms."""
    maintenance.adjust_for_splits(warehouse, read_feed(warehouse.spark, args.feed))


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Merge the small files of the appended tables, and list the folders that are no longer read."""
    maintenance.compact(warehouse, args.max_parts, args.target_mb << 20)
    for name in (*CORE_TABLES, *DERIVED_SCHEMAS):
        for folder in warehouse.table(name).superseded():
            print(folder)


def _quote(warehouse: Warehouse, args: Arguments) -> None:
    """Print a stock's snapshot."""
    _print_json_lines(MarketDataClient(warehouse, args.today).quote(args.ticker))


def _history(warehouse: Warehouse, args: Arguments) -> None:
    """Print a stock's bars with their moving averages."""
    _print_json_lines(
        MarketDataClient(warehouse, args.today).history(
            args.ticker, args.start, args.end
        )
    )


def _technicals(warehouse: Warehouse, args: Arguments) -> None:
    """Print a stock's indicators."""
    _print_json_lines(
        MarketDataClient(warehouse, args.today).technicals(args.ticker, args.days)
    )


def _top_movers(warehouse: Warehouse, args: Arguments) -> None:
    """Print the highest 30-day returns."""
    _print_json_lines(MarketDataClient(warehouse, args.today).top_movers(args.limit))


def _sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run a statement over the published views and export its result as JSON lines."""
    views.publish_views(warehouse, args.today)
    export_json(warehouse.spark.sql(args.statement), args.output)


def _read_watchlist(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return warehouse.spark.read.schema(WATCHLIST).parquet(args.watchlist)


def _prepare_load(
    warehouse: Warehouse, args: Arguments
) -> tuple[ingest.FeedReader, DataFrame, date]:
    """Make the warehouse ready for today's bars, and return the arguments that every feed load takes."""
    setup.ensure_calendar_coverage(warehouse, args.today)
    options = {
        "skip_broken_files": args.skip_broken_files,
        "days": trailing_date_range(args.today, args.days),
    }
    reader = partial(read_feed, warehouse.spark, args.feed, args.format, **options)
    return reader, _read_watchlist(warehouse, args), args.today


def _finish_run(run: Run) -> None:
    print(run)
    run.raise_if_failed()


def _print_json_lines(answer: DataFrame) -> None:
    """Print a short answer, such as one stock's rows or a top list, as JSON lines."""
    for (line,) in to_json_lines(answer).collect():
        print(line)


def _print_health(report: monitoring.HealthReport | None) -> None:
    """Print the report and then every missing ticker, a partition of them at a time."""
    print(report or "The health checks could not run")
    if report and not report.ok:
        for (ticker,) in report.missing.orderBy("ticker").toLocalIterator():
            print(f"no bars: {ticker}")


def _job_days(text: str) -> int:
    try:
        settings.validate_job_days(int(text), "the value")
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebell", description="An end-of-day stock price warehouse on Spark."
    )
    parser.add_argument("warehouse", help="the warehouse's folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Warehouse, Arguments], int | None],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=run.__doc__
        )
        added.add_argument(
            "--today", type=date.fromisoformat, default=exchange_now().date()
        )
        added.set_defaults(command=run)
        return added

    def feed_command(
        run: Callable[[Warehouse, Arguments], None],
    ) -> argparse.ArgumentParser:
        added = command(run)
        added.add_argument(
            "--feed", required=True, help="a file or folder of feed rows"
        )
        added.add_argument(
            "--watchlist", required=True, help="the watchlist as Parquet"
        )
        added.add_argument("--format", choices=FEED_FORMATS, default="parquet")
        added.add_argument("--skip-broken-files", action="store_true")
        return added

    command(_setup).add_argument(
        "--watchlist", required=True, help="the watchlist as Parquet"
    )

    daily = feed_command(_ingest)
    daily.add_argument("--days", type=int, default=settings.LOOKBACK_DAYS)
    daily.add_argument(
        "--tickers", nargs="*", help="load only these instead of the watchlist"
    )
    feed_command(_backfill).add_argument(
        "--days", type=_job_days, default=settings.BACKFILL_DAYS
    )
    feed_command(_ingest_and_report).set_defaults(days=settings.LOOKBACK_DAYS)
    feed_command(_ingest_and_check).set_defaults(days=settings.LOOKBACK_DAYS)
    command(_ingest_files).add_argument("folder")

    stream = command(_stream)
    stream.add_argument("landing", help="the folder in which Parquet feed files land")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when all files are done",
    )

    check = command(_check)
    check.add_argument(
        "--max-staleness-days", type=int, default=settings.MAX_STALENESS_DAYS
    )
    check.add_argument("--min-rows", type=int, default=settings.MIN_FACT_ROWS)
    check.add_argument("--error-warn-rows", type=int, default=settings.ERROR_WARN_ROWS)
    command(_gate)
    command(_maintain).add_argument(
        "--retention-days", type=_job_days, default=settings.ERROR_RETENTION_DAYS
    )
    command(_replay_errors).add_argument(
        "--max-move", type=float, required=True, help="a fraction; 1.0 allows 100%%"
    )
    command(_merge_reports).add_argument(
        "reports", help="the closing reports as Parquet"
    )
    command(_mark_holidays)
    command(_adjust_splits).add_argument(
        "--feed", required=True, help="the feed as Parquet"
    )
    compact = command(_compact)
    compact.add_argument(
        "--max-parts",
        type=int,
        default=0,
        help="leave alone the tables with no more parts than this",
    )
    compact.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of a merged file",
    )

    command(_quote).add_argument("ticker")
    history = command(_history)
    history.add_argument("ticker")
    history.add_argument("--start", type=date.fromisoformat)
    history.add_argument("--end", type=date.fromisoformat)
    indicators = command(_technicals)
    indicators.add_argument("ticker")
    indicators.add_argument("--days", type=int, default=settings.TECHNICALS_DAYS)
    command(_top_movers).add_argument("--limit", type=int, default=10)

    sql = command(_sql)
    sql.add_argument("statement")
    sql.add_argument("--output", required=True, help="a new folder for the result")
    return parser
