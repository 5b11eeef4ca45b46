"""Feed diagnostics from raw deliveries: revisions, lateness, coverage and reconciliation with the warehouse.

The feed can repeat a symbol, a bar or even a row any number of times. To handle that skew, every operator starts
with an aggregation that Spark combines map-side, and only then joins or sorts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from closebell.functions.series import date_ordered_window
from closebell.operators.loading import deduplicate_deliveries, filter_valid_deliveries
from closebell.operators.quality import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    is_stale,
    worst_status,
)
from closebell.operators.star import with_stock_attributes
from closebell.operators.validation import has_invalid_prices, with_error_type
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE, PRICE_COLUMNS
from closebell.settings import LOOKBACK_DAYS

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def find_revisions(raw: DataFrame) -> DataFrame:
    """Return bars with conflicting valid deliveries, with the first and last close and volume. Loads keep the first."""
    versions = (
        filter_valid_deliveries(raw)
        .groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS)
        .agg(
            count_distinct("feed_id").alias("deliveries"),
            F.min("feed_id").alias("first_id"),
            F.max("feed_id").alias("last_id"),
        )
    )
    per_bar = versions.groupBy(*BAR_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("versions"),
        min_by("close", "first_id").alias("first_close"),
        max_by("close", "last_id").alias("last_close"),
        min_by("volume", "first_id").alias("first_volume"),
        max_by("volume", "last_id").alias("last_volume"),
    )
    return per_bar.filter(col("versions") > 1)


def find_prev_close_mismatches(raw: DataFrame) -> DataFrame:
    """Return bars whose ``prev_close`` differs from the prior bar's close, indicating a split, revision or gap."""
    lagged = deduplicate_deliveries(
        filter_valid_deliveries(raw), ["close", "prev_close"]
    ).select(
        *BAR_KEY,
        lag("trade_date").over(date_ordered_window("ticker")).alias("prior_date"),
        lag("close").over(date_ordered_window("ticker")).alias("prior_close"),
        "prev_close",
    )
    reported = col("prev_close")
    expected = col("prior_close")
    return lagged.filter((reported != 0) & (reported != expected)).withColumn(
        "ratio", reported / expected
    )


def summarize_lateness(raw: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count bars per trade date by first arrival: early, same day, within the lookback window or beyond it."""
    first_landed_date = F.min("landed_at").cast("date")
    delays = (
        filter_valid_deliveries(raw)
        .groupBy(*BAR_KEY)
        .agg(datediff(first_landed_date, "trade_date").alias("delay"))
    )
    delay = col("delay")
    return delays.groupBy("trade_date").agg(
        count("*").alias("bars"),
        count_if(delay < 0).alias("early"),
        count_if(delay == 0).alias("same_day"),
        count_if(delay.between(1, lookback_days)).alias("within_lookback"),
        count_if(delay > lookback_days).alias("needs_backfill"),
        F.max(delay).alias("max_delay_days"),
    )


def reconcile_feed(raw: DataFrame, bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return mismatches between the feed and the warehouse, labelled 'feed_only', 'stored_only' or 'differs'.

    A stored bar counts as missing from the feed only within the feed's date range for its ticker.
    A feed price that overflows the stored type is reported as null and never matches a stored value.
    """
    rounded_prices = (col(name).try_cast(PRICE).alias(name) for name in PRICE_COLUMNS)
    max_abs_price = greatest(*(F.abs(name) for name in PRICE_COLUMNS))
    feed_bars = deduplicate_deliveries(filter_valid_deliveries(raw)).select(
        *BAR_KEY,
        struct(*rounded_prices, "volume").alias("feed"),
        max_abs_price.try_cast(PRICE).isNull().alias("overflows"),
    )
    stored_bars = with_stock_attributes(bars, stocks, "ticker").select(
        *BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("stored")
    )
    outcome = (
        when(col("stored").isNull(), "feed_only")
        .when(col("feed").isNull(), "stored_only")
        .when(col("overflows") | ~col("feed").eqNullSafe(col("stored")), "differs")
    )
    value_columns = (
        col(side)[name].alias(f"{side}_{name}")
        for name in ("close", "volume")
        for side in ("feed", "stored")
    )
    # Matching bars are only needed for the feed's date range, so drop their values before the window.
    mismatch = when(
        outcome.isNotNull(), struct(outcome.alias("outcome"), *value_columns)
    ).alias("finding")
    in_feed = col("feed").isNotNull().alias("in_feed")
    compared = feed_bars.join(stored_bars, list(BAR_KEY), "full").select(
        *BAR_KEY, in_feed, mismatch
    )
    feed_date = when(col("in_feed"), col("trade_date"))
    ticker_window = Window.partitionBy("ticker")
    in_feed_range = col("trade_date").between(
        F.min(feed_date).over(ticker_window), F.max(feed_date).over(ticker_window)
    )
    flagged = compared.withColumn("in_span", in_feed_range)
    return flagged.filter(col("in_span") & col("finding").isNotNull()).select(
        *BAR_KEY, "finding.*"
    )


def summarize_daily_quality(
    raw: DataFrame, stocks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the six data quality checks on each day's raw deliveries and roll them up to one status per day."""
    landed_date = col("landed_date")
    trade_date = col("trade_date")
    per_bar = (
        with_error_type(raw)
        .groupBy(col("landed_at").cast("date").alias("landed_date"), *BAR_KEY)
        .agg(
            count("*").alias("total_rows"),
            count_if(has_invalid_prices()).alias("bad_rows"),
            count("error_type").alias("rejected_rows"),
        )
    )
    is_duplicate = (
        (col("total_rows") > 1) & col("ticker").isNotNull() & trade_date.isNotNull()
    )
    per_ticker = per_bar.groupBy(landed_date, "ticker").agg(
        F.max(when(trade_date <= landed_date, trade_date)).alias("newest"),
        count_if(is_duplicate).alias("duplicate_groups"),
        *(
            F.sum(name).alias(name)
            for name in ("total_rows", "bad_rows", "rejected_rows")
        ),
    )
    active_stocks = stocks.filter("is_active").select("ticker", "is_active")
    per_day = (
        per_ticker.join(active_stocks, "ticker", "left")
        .groupBy(landed_date)
        .agg(
            datediff(landed_date, F.max("newest")).alias("staleness_days"),
            F.sum("total_rows").alias("total_rows"),
            (active_stocks.agg(count("*")).scalar() - count("is_active")).alias(
                "missing_count"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("duplicate_groups", "bad_rows", "rejected_rows")
            ),
        )
    )
    failure_conditions = [
        is_stale(col("staleness_days"), thresholds),
        col("total_rows") < thresholds.min_rows,
        *(col(name) > 0 for name in ("missing_count", "duplicate_groups", "bad_rows")),
    ]
    failed_count = sum(condition.cast("int") for condition in failure_conditions)
    status = worst_status(
        failed_count > 0, col("rejected_rows") > thresholds.error_warn_rows
    )
    return per_day.withColumns({"failed_checks": failed_count, "worst_status": status})


def estimate_coverage(raw: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count rows and approximate distinct tickers and bars over each landing date and the preceding ``days`` days.

    The feed is scanned once to build daily HyperLogLog sketches, and only those are exploded across rolling windows.
    """
    daily_sketches = (
        raw.dropna(subset=list(BAR_KEY))
        .groupBy(col("landed_at").cast("date").alias("day"))
        .agg(
            count("*").alias("total_rows"),
            hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "landed_date", explode(sequence("day", date_add("day", days)))
        )
        .groupBy("landed_date")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("tickers", "bars")
            ),
            F.max("day").alias("last_delivery"),
        )
    )
    return rolling_counts.filter(col("last_delivery") == col("landed_date")).drop(
        "last_delivery"
    )


def assess_backfill_candidates(
    missing_stocks: DataFrame,
    raw: DataFrame,
    watched_tickers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Report watchlist membership, feed row counts and loadable bars for each of ``missing_stocks``."""
    per_bar = (
        with_error_type(raw)
        .groupBy(*BAR_KEY)
        .agg(count("*").alias("feed_rows"), count("error_type").alias("rejected_rows"))
        .join(
            broadcast(calendar.select("full_date")),
            col("trade_date") == col("full_date"),
            "left",
        )
    )
    loadable_date = when(col("feed_rows") > col("rejected_rows"), col("full_date"))
    per_ticker = per_bar.groupBy("ticker").agg(
        *(F.sum(name).alias(name) for name in ("feed_rows", "rejected_rows")),
        count(loadable_date).alias("loadable_bars"),
        F.min(loadable_date).alias("first_date"),
        F.max(loadable_date).alias("last_date"),
    )
    watchlist_flags = watched_tickers.withColumn("on_watchlist", lit(True))
    candidates = missing_stocks.select("ticker", "company_name", "sector").join(
        watchlist_flags, "ticker", "left"
    )
    return candidates.join(per_ticker, "ticker", "left").fillna(0).fillna(False)
