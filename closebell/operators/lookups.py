"""Batch lookups for tables of read requests. A few tickers dominate the requests, so every join expects skew.

Requested tickers are upper-cased but not trimmed. Unknown tickers produce no result rows and raise no error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    inline,
    lit,
    struct,
    unix_date,
    upper,
)

from closebell.operators.indicators import technicals, with_report_averages
from closebell.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    join_skewed,
    prefilter_by_keys,
)
from closebell.schemas import BAR_VALUE_COLUMNS
from closebell.settings import BARS_PER_YEAR, HISTORY_DAYS, TECHNICALS_DAYS
from closebell.sources.scratch import materialize

# Each request fans out to about a year of bars in a join, so scale the salt bucket size down by that factor.
_REQUESTS_PER_SALT_BUCKET = ROWS_PER_SALT_BUCKET // BARS_PER_YEAR


def match_requested_tickers(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count requests per ticker and flag whether it matches a stored ticker as typed and when upper-cased."""
    request_counts = (
        requests.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(count("*").alias("requests"))
    )
    for flag, join_key in {
        "known_as_typed": col("ticker"),
        "known_upper": upper("ticker"),
    }.items():
        known_tickers = stocks.select(col("ticker").alias(flag))
        request_counts = request_counts.join(
            known_tickers, join_key == col(flag), "left"
        ).withColumn(flag, col(flag).isNotNull())
    return request_counts


def find_frequent_tickers(
    requests: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return tickers with at least ``min_share`` of all requests, with counts accurate to ``tolerance`` of the total.

    Each task keeps a fixed-size sketch, so the long tail of rare tickers is never shuffled.
    """
    threshold = min_share - tolerance / 2
    # A sketch that tracks k items overcounts by less than 3/k of the total.
    top_k = expr(
        f"approx_top_k(upper(ticker), {int(2 / threshold)}, {int(8 / tolerance)})"
    )
    summary = requests.filter(col("ticker").isNotNull()).agg(
        top_k.alias("top"), count("*").alias("total")
    )
    request_counts = summary.select(inline("top").alias("ticker", "requests"), "total")
    return request_counts.filter(col("requests") >= col("total") * threshold).drop(
        "total"
    )


def lookup_quotes(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the snapshot row for each quote request."""
    quote_requests = _filter_requests_by_kind(requests, "quote").select(
        "request_id", "ticker"
    )
    return join_skewed(
        quote_requests, snapshot.drop("avg_vol_30d"), ["ticker"], spread_by="request_id"
    )


def lookup_price_histories(
    requests: DataFrame, bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the bars in each history request's date range, with moving averages computed within that range only.

    The end date defaults to the request date, and the start date to 90 days before the end date.
    """
    last_day = unix_date(coalesce("to_date", "request_date"))
    first_day = coalesce(unix_date("from_date"), last_day - HISTORY_DAYS)
    history_requests = _resolve_request_stock_ids(requests, "history", stocks).select(
        "request_id",
        "ticker",
        "stock_id",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )
    history_requests = materialize(history_requests, "history-requests")
    candidate_bars = prefilter_by_keys(
        bars, history_requests.select("stock_id"), bounded_by=history_requests
    )
    matched = _join_bars_in_ranges(
        history_requests,
        candidate_bars.select("stock_id", "trade_date", *BAR_VALUE_COLUMNS),
        spread_by="request_id",
    )
    return with_report_averages(
        matched.select("request_id", "ticker", "trade_date", *BAR_VALUE_COLUMNS),
        key="request_id",
    )


def lookup_technicals(
    requests: DataFrame, bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return indicators over each technicals request's lookback. Each distinct stock and range is computed once."""
    range_keys = ["stock_id", "first_day", "last_day"]
    lookback = coalesce("lookback_days", lit(TECHNICALS_DAYS))
    last_day = unix_date("request_date")
    technicals_requests = _resolve_request_stock_ids(
        requests, "technicals", stocks
    ).select(
        "request_id",
        "ticker",
        lookback.alias("lookback_days"),
        "stock_id",
        (last_day.cast("long") - lookback).alias("first_day"),
        last_day.alias("last_day"),
    )
    closes = prefilter_by_keys(
        bars, technicals_requests.select("stock_id"), bounded_by=requests
    ).select("stock_id", "trade_date", "close")
    matched = _join_bars_in_ranges(
        technicals_requests.select(*range_keys).distinct(),
        closes,
        spread_by="first_day",
    )
    indicators = technicals(
        matched.select(struct(*range_keys).alias("question"), "trade_date", "close"),
        key="question",
    )
    indicators = indicators.select("question.*", *indicators.columns[1:])
    return join_skewed(
        technicals_requests, indicators, range_keys, spread_by="request_id"
    ).drop(*range_keys)


def lookup_point_in_time_quotes(
    requests: DataFrame, bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the latest bar loaded as of each quote request, with its staleness in days.

    A bar is valid from its load time until a newer bar is loaded. These validity intervals do not overlap, so each
    request matches at most one.
    """
    quote_requests = _resolve_request_stock_ids(requests, "quote", stocks)
    newer_bars_window = (
        Window.partitionBy("stock_id")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_from = col("created_at")
    valid_to = col("shown_until")
    first_requested_at = requests.agg(F.min("requested_at")).scalar()
    validity_intervals = (
        prefilter_by_keys(bars, quote_requests.select("stock_id"), bounded_by=requests)
        .filter(valid_from.isNotNull())
        .select(
            "stock_id",
            "trade_date",
            "close",
            valid_from,
            F.min(valid_from).over(newer_bars_window).alias("shown_until"),
        )
        .filter(
            valid_to.isNull()
            | ((valid_from < valid_to) & (first_requested_at < valid_to))
        )
    )
    requested_at = col("requested_at")
    in_interval = (valid_from <= requested_at) & (
        valid_to.isNull() | (requested_at < valid_to)
    )
    joined = join_skewed(
        quote_requests,
        validity_intervals,
        ["stock_id"],
        "left",
        spread_by="request_id",
        condition=in_interval,
        rows_per_lane=_REQUESTS_PER_SALT_BUCKET,
    )
    return joined.select(
        "request_id",
        "ticker",
        col("trade_date").alias("latest_date"),
        col("close").alias("latest_close"),
        datediff("request_date", "trade_date").alias("staleness_days"),
    )


def _filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    normalized_columns = {
        "ticker": upper("ticker"),
        "request_date": col("requested_at").cast("date"),
    }
    return requests.filter(
        (col("kind") == kind) & col("ticker").isNotNull()
    ).withColumns(normalized_columns)


def _resolve_request_stock_ids(
    requests: DataFrame, kind: str, stocks: DataFrame
) -> DataFrame:
    stock_ids = stocks.select("ticker", "stock_id")
    return join_skewed(
        _filter_requests_by_kind(requests, kind),
        stock_ids,
        ["ticker"],
        spread_by="request_id",
    )


def _join_bars_in_ranges(
    ranges: DataFrame, bars: DataFrame, spread_by: str
) -> DataFrame:
    """Join each range to its stock's bars from ``first_day`` to ``last_day``, inclusive.

    The bounds are epoch days rather than dates, so a large lookback cannot overflow them.
    """
    in_range = unix_date("trade_date").between(col("first_day"), col("last_day"))
    return join_skewed(
        ranges,
        bars,
        ["stock_id"],
        spread_by=spread_by,
        condition=in_range,
        rows_per_lane=_REQUESTS_PER_SALT_BUCKET,
    )
