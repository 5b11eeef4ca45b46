"""Data quality checks for the warehouse.

Each check returns a single-row DataFrame with ``position``, ``name``, ``status``, ``measured``, a ``detail`` message
and ``metrics`` as JSON. Metrics are computed and evaluated in Spark, so a report is a single query plan.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    first,
    format_string,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from closebell import settings
from closebell.operators.audit import FAILED
from closebell.operators.validation import has_invalid_prices

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Check names, in report order.
CHECK_NAMES = (
    "freshness",
    "row_volume",
    "completeness",
    "duplicates",
    "price_sanity",
    "error_rate",
)

MAX_TICKERS_IN_DETAIL = 10


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the quality checks. A value equal to its threshold passes, and zero is a valid threshold."""

    max_staleness_days: int = settings.MAX_STALENESS_DAYS
    min_rows: int = settings.MIN_FACT_ROWS
    error_warn_rows: int = settings.ERROR_WARN_ROWS


DEFAULT_THRESHOLDS = Thresholds()


def worst_status(fail_condition: Column, warn_condition: Column) -> Column:
    """Return the most severe status that applies: FAIL, then WARN, otherwise PASS."""
    return when(fail_condition, FAIL).when(warn_condition, WARN).otherwise(PASS)


def is_stale(staleness_days: Column, thresholds: Thresholds) -> Column:
    """Return whether the latest bar is missing or older than the staleness threshold."""
    return staleness_days.isNull() | (staleness_days > thresholds.max_staleness_days)


def check_freshness(
    facts: DataFrame,
    calendar: DataFrame,
    today: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report FAIL if there are no bars or the latest bar is stale."""
    return _run_checks(
        _with_dates(facts, calendar),
        _freshness_result(F.max("full_date"), today, thresholds),
    )


def check_row_volume(
    facts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report FAIL if the row count is below the minimum, which suggests an unloaded or truncated table."""
    return _run_checks(facts, _row_volume_result(F.count("*"), thresholds))


def check_price_sanity(facts: DataFrame) -> DataFrame:
    """Report FAIL if any stored bar has prices that validation should have rejected."""
    return _run_checks(facts, _price_sanity_result(count_if(has_invalid_prices())))


def find_missing_stocks(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the active stocks that have no bars."""
    return stocks.filter("is_active").join(
        facts.select("stock_id").distinct(), "stock_id", "left_anti"
    )


def check_completeness(missing_stocks: DataFrame) -> DataFrame:
    """Report FAIL if :func:`find_missing_stocks` returned any rows. Use :func:`with_missing_tickers` to list them all."""
    return _run_checks(
        missing_stocks,
        _completeness_result(F.count("*"), _collect_first_tickers(missing_stocks)),
    )


def with_missing_tickers(checks: DataFrame, missing_stocks: DataFrame) -> DataFrame:
    """Expand a failed completeness check into one row per ``missing_ticker``, without truncating the list."""
    tickers = missing_stocks.select(col("ticker").alias("missing_ticker"))
    is_incomplete = (col("name") == "completeness") & (col("status") == FAIL)
    failed_check = checks.filter(is_incomplete).agg(first(struct("*"))).scalar()
    expanded = tickers.select(failed_check.alias("verdict"), "missing_ticker").select(
        "verdict.*", "missing_ticker"
    )
    return (
        checks.filter(~is_incomplete)
        .unionByName(expanded, allowMissingColumns=True)
        .orderBy("position", "missing_ticker")
    )


def check_duplicates(facts: DataFrame) -> DataFrame:
    """Report FAIL if any (stock, date) key has multiple bars. Counts duplicated keys, not surplus rows."""
    key_counts = facts.groupBy("stock_id", "date_id").agg(F.count("*").alias("copies"))
    return _run_checks(key_counts, _duplicates_result(count_if(col("copies") > 1)))


def check_error_rate(
    errors: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report WARN if the error log's row count exceeds the threshold. This check never fails."""
    row_count = F.count("*")
    limit = lit(thresholds.error_warn_rows)
    detail = format_string(
        "The error log holds %d rows; the warning level is %d", row_count, limit
    )
    result = _build_check_result(
        "error_rate",
        row_count,
        when(row_count > limit, WARN),
        detail,
        error_log_rows=row_count,
        warn_threshold=limit,
    )
    return _run_checks(errors, result)


def compute_stock_coverage(
    facts: DataFrame, stocks: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the per-stock statistics the checks need, with one scan and one shuffle of the fact table.

    ``ticker`` is populated only for active stocks that have no bars.
    """
    projected = facts.select("stock_id", "date_id", has_invalid_prices().alias("bad"))
    daily_stats = (
        _with_dates(projected.repartition("stock_id"), calendar)
        .groupBy("stock_id", "date_id", "full_date")
        .agg(F.count("*").alias("bars"), count_if("bad").alias("bad_rows"))
    )
    stock_stats = daily_stats.groupBy("stock_id").agg(
        F.max("full_date").alias("latest"),
        F.sum("bars").alias("bars"),
        F.sum("bad_rows").alias("bad_rows"),
        count_if(col("bars") > 1).alias("repeated_days"),
    )
    coverage = stock_stats.join(
        stocks.filter("is_active").select("stock_id", "ticker"), "stock_id", "full"
    )
    return coverage.withColumn("ticker", when(col("bars").isNull(), col("ticker")))


def build_quality_report(
    coverage: DataFrame,
    errors: DataFrame,
    today: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    list_all: bool = False,
) -> DataFrame:
    """Build the ordered report of all six checks from the output of :func:`compute_stock_coverage`.

    ``list_all`` collects every missing ticker into the metrics, which is a single value. Otherwise ``coverage`` is
    read twice and should be materialized; use :func:`with_missing_tickers` to get the tickers as rows.
    """
    bar_count, duplicate_count, invalid_count = (
        coalesce(F.sum(name), lit(0)) for name in ("bars", "repeated_days", "bad_rows")
    )
    if list_all:
        tickers = sort_array(collect_list("ticker"))
        completeness = _completeness_result(
            F.count("ticker"),
            F.slice(tickers, 1, MAX_TICKERS_IN_DETAIL),
            missing=tickers,
        )
    else:
        completeness = _completeness_result(
            F.count("ticker"), _collect_first_tickers(coverage.dropna(subset="ticker"))
        )
    fact_checks = (
        _freshness_result(F.max("latest"), today, thresholds),
        _row_volume_result(bar_count, thresholds),
        _duplicates_result(duplicate_count),
    )
    checks = _run_checks(
        coverage, *fact_checks, completeness, _price_sanity_result(invalid_count)
    ).unionByName(check_error_rate(errors, thresholds))
    return checks.orderBy("position").limit(len(CHECK_NAMES))


def summarize_report(report: DataFrame) -> DataFrame:
    """Aggregate a report into one row: worst status, ``ok`` flag, failed check names, exit code and all checks."""
    is_failed = col("status") == FAIL
    any_failed = count_if(is_failed) > 0
    failures = sort_array(collect_list(when(is_failed, struct("position", "name"))))
    return report.agg(
        worst_status(any_failed, count_if(col("status") == WARN) > 0).alias(
            "worst_status"
        ),
        (~any_failed).alias("ok"),
        array_join(failures["name"], ", ").alias("failed_checks"),
        any_failed.cast("int").alias("exit_code"),
        sort_array(collect_list(struct(*report.columns))).alias("checks"),
    )


def with_overall_status(report: DataFrame) -> DataFrame:
    """Add the report's overall ``worst_status`` and ``exit_code`` to every row."""
    return summarize_report(report).select(
        inline("checks"), "worst_status", "exit_code"
    )


def evaluate_quality_gate(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a one-row gate result that blocks downstream jobs if there are no runs or bars, or the latest run FAILED."""
    latest_run = runs.agg(
        F.max("run_id").alias("run_id"),
        *(max_by(name, "run_id").alias(name) for name in ("status", "rows_inserted")),
    )
    reason = (
        when(col("run_id").isNull(), "no_run")
        .when(col("status") == FAILED, "run_failed")
        .when(col("fact_rows") == 0, "no_facts")
    )
    gate_inputs = latest_run.withColumn("fact_rows", facts.agg(F.count("*")).scalar())
    return gate_inputs.withColumns({"passed": reason.isNull(), "reason": reason})


def check_stock_health(
    bars: DataFrame,
    stocks: DataFrame,
    errors: DataFrame,
    today: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate the freshness, completeness, price and error checks for each active stock."""
    bar_stats = bars.groupBy("stock_id").agg(
        F.count("*").alias("bars"),
        F.max("trade_date").alias("latest_date"),
        datediff(lit(today), F.max("trade_date")).alias("staleness_days"),
        count_if(has_invalid_prices()).alias("bad_rows"),
    )
    error_counts = errors.groupBy("ticker").agg(F.count("*").alias("error_rows"))
    fail_condition = is_stale(col("staleness_days"), thresholds) | (col("bad_rows") > 0)
    return (
        stocks.filter("is_active")
        .join(bar_stats, "stock_id", "left")
        .join(error_counts, "ticker", "left")
        .select("ticker", *bar_stats.columns[1:], "error_rows")
        .fillna(0, ["bars", "bad_rows", "error_rows"])
        .withColumn(
            "status",
            worst_status(
                fail_condition, col("error_rows") > thresholds.error_warn_rows
            ),
        )
    )


def _build_check_result(
    name: str, measured: Column, status: Column, detail: Column, **metrics: Column
) -> Column:
    """Build a check's result row as a struct. A null ``status`` defaults to PASS."""
    return struct(
        lit(CHECK_NAMES.index(name) + 1).alias("position"),
        lit(name).alias("name"),
        coalesce(status, lit(PASS)).alias("status"),
        measured.cast("long").alias("measured"),
        detail.alias("detail"),
        to_json(
            struct(*(v.alias(k) for k, v in metrics.items())),
            {"ignoreNullFields": "false"},
        ).alias("metrics"),
    )


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    return df.select(array(*checks).alias("checks")).select(inline("checks"))


def _with_dates(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    return facts.join(
        broadcast(calendar.select("date_id", "full_date")), "date_id", "left"
    )


def _freshness_result(
    latest_date: Column, today: date, thresholds: Thresholds
) -> Column:
    age_days = datediff(lit(today), latest_date)
    limit = lit(thresholds.max_staleness_days)
    message = format_string(
        "The last bar (%s) is %d days old; the limit is %d",
        latest_date.cast("string"),
        age_days,
        limit,
    )
    detail = when(latest_date.isNull(), "No bars are stored").otherwise(message)
    return _build_check_result(
        "freshness",
        age_days,
        when(is_stale(age_days, thresholds), FAIL),
        detail,
        latest=latest_date,
        staleness_days=age_days,
    )


def _row_volume_result(row_count: Column, thresholds: Thresholds) -> Column:
    min_rows = lit(thresholds.min_rows)
    detail = format_string(
        "%d bars are stored; at least %d are expected", row_count, min_rows
    )
    return _build_check_result(
        "row_volume",
        row_count,
        when(row_count < min_rows, FAIL),
        detail,
        total_rows=row_count,
        min_rows=min_rows,
    )


def _collect_first_tickers(missing_stocks: DataFrame) -> Column:
    return (
        missing_stocks.orderBy("ticker")
        .limit(MAX_TICKERS_IN_DETAIL)
        .agg(sort_array(collect_list("ticker")))
        .scalar()
    )


def _completeness_result(
    count: Column, first_tickers: Column, **metrics: Column
) -> Column:
    message = format_string(
        "Active stocks without a bar (%d): %s", count, array_join(first_tickers, ", ")
    )
    suffix = when(count > MAX_TICKERS_IN_DETAIL, " and more").otherwise("")
    detail = when(count == 0, "Every active stock has bars").otherwise(
        concat(message, suffix)
    )
    return _build_check_result(
        "completeness",
        count,
        when(count > 0, FAIL),
        detail,
        missing_count=count,
        **metrics,
    )


def _duplicates_result(duplicate_count: Column) -> Column:
    detail = format_string(
        "%d pairs of stock and day have more than one bar", duplicate_count
    )
    return _build_check_result(
        "duplicates",
        duplicate_count,
        when(duplicate_count > 0, FAIL),
        detail,
        duplicate_groups=duplicate_count,
    )


def _price_sanity_result(invalid_count: Column) -> Column:
    detail = format_string(
        "%d bars close at or below zero or have their high below their low",
        invalid_count,
    )
    return _build_check_result(
        "price_sanity",
        invalid_count,
        when(invalid_count > 0, FAIL),
        detail,
        bad_rows=invalid_count,
    )
