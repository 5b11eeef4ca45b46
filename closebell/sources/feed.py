"""Read the typed price feed and convert it to *raw bars* with canonical columns and exchange-local trade dates.

Raw bars retain ``feed_id``, which defines their arrival order, and ``landed_at``. This module does not validate them.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from closebell.functions.dates import trade_date, trading_day_start_utc
from closebell.operators.joins import join_skewed
from closebell.operators.validation import nan_to_null
from closebell.schemas import (
    BAR_VALUE_COLUMNS,
    PRICE_FEED,
    RAW_BAR_COLUMNS,
    STRING,
    make_schema,
)
from closebell.settings import EQUITY_SERIES
from closebell.sources import filesystem

log = logging.getLogger(__name__)

FEED_FORMATS = ("parquet", "orc", "json", "csv")

# Rows without a ``feed_id`` get a synthetic ID at or above this value, so they sort after all other rows.
FIRST_SYNTHETIC_ID = 2**62

_DATE_PARTITION_PATTERN = re.compile(r"trade_date=(\d{4}-\d\d-\d\d)")
_UNPARSED = "_unparsed"
_MALFORMED = "_malformed"
_FILE = "_file"

# Reject files whose header does not match the schema. By default, Spark would bind the columns by position.
_TEXT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _UNPARSED,
    "header": True,
    "enforceSchema": False,
}


class SkippedCounts(NamedTuple):
    """Counts of files that produced no records (unreadable or empty) and of records skipped in the remaining files.

    A record is skipped if it is malformed text, or comes after the point of corruption in a Parquet or ORC file.
    """

    files: int = 0
    records: int = 0


def read_feed(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "parquet",
    *,
    skip_broken_files: bool = False,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Read feed files with the declared schema. A CSV header must match the schema's column names and order exactly.

    Malformed text records get a null series, so they never become bars. Unreadable files raise an error unless
    ``skip_broken_files`` is set. :func:`skipped_input` counts both. If a directory is partitioned by
    ``trade_date=YYYY-MM-DD``, partitions outside the inclusive ``days`` range are pruned.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if days:
        paths = [
            partition_path
            for path in paths
            for partition_path in _list_partition_paths(spark, path, *days)
        ]
    options = {"ignoreCorruptFiles": skip_broken_files, "recursiveFileLookup": True}
    metadata_cols = (
        [col("_metadata.file_path").alias(_FILE)] if skip_broken_files else []
    )
    if file_format in ("parquet", "orc"):
        return spark.read.load(paths, file_format, PRICE_FEED, **options).select(
            "*", *metadata_cols
        )

    string_schema = make_schema(**dict.fromkeys([*PRICE_FEED.names, _UNPARSED], STRING))
    text_df = spark.read.load(
        paths, file_format, string_schema, **options, **_TEXT_OPTIONS
    )
    typed_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in PRICE_FEED
    }
    # Reference every field to prevent column pruning: the CSV parser only detects a wrong field count if it reads them all.
    raw_not_null, typed_not_null = (
        array(*map(isnotnull, cols))
        for cols in (typed_cols.keys(), typed_cols.values())
    )
    is_malformed = col(_UNPARSED).isNotNull() | (raw_not_null != typed_not_null)
    typed_cols["series"] = when(~is_malformed, typed_cols["series"])
    return text_df.select(
        *(value.alias(name) for name, value in typed_cols.items()),
        is_malformed.alias(_MALFORMED),
        *metadata_cols,
    )


def skipped_input(feed_df: DataFrame) -> SkippedCounts:
    """Count and log the files and records skipped by :func:`read_feed`. No scan runs if the read cannot skip anything."""
    skipped_files = skipped_records = 0
    if _FILE in feed_df.columns:
        files_read, skipped_records = (
            _count_lost_records_by_file(feed_df)
            .agg(count("*"), coalesce(F.sum("lost"), lit(0)))
            .first()
        )
        skipped_files = len(feed_df.inputFiles()) - files_read
    elif _MALFORMED in feed_df.columns:
        skipped_records = feed_df.filter(_MALFORMED).count()
    if skipped_files or skipped_records:
        log.warning(
            "skipped %d files and %d records of the feed",
            skipped_files,
            skipped_records,
        )
    return SkippedCounts(skipped_files, skipped_records)


def _count_lost_records_by_file(feed_df: DataFrame) -> DataFrame:
    """Return the number of skipped records, as ``lost``, for each file that produces at least one record."""
    by_file = feed_df.groupBy(_FILE)
    if _MALFORMED in feed_df.columns:
        return by_file.agg(count_if(_MALFORMED).alias("lost"))
    # Corruption is only detected in data that is read, so one count reads every column while the other uses the file footers.
    readable_counts_df = by_file.agg(
        count_if(bit_count(xxhash64(*PRICE_FEED.names)) >= 0).alias("readable")
    )
    return readable_counts_df.join(by_file.count(), _FILE).withColumn(
        "lost", col("count") - col("readable")
    )


def _list_partition_paths(
    spark: SparkSession, path: str, start: date, end: date
) -> list[str]:
    names = [
        name
        for name in filesystem.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    partition_dates = {
        name: date.fromisoformat(match[1])
        for name in names
        if (match := _DATE_PARTITION_PATTERN.fullmatch(name))
    }
    return (
        [
            f"{path}/{name}"
            for name in names
            if start <= partition_dates.get(name, start) <= end
        ]
        if partition_dates
        else [path]
    )


def to_raw_bars(feed_df: DataFrame) -> DataFrame:
    """Convert the feed's equity rows to raw bars, keeping duplicates."""
    equity_df = feed_df.filter(col("series") == EQUITY_SERIES).withColumns(
        {"ticker": col("symbol"), "trade_date": trade_date(col("bar_ts"))}
    )
    return nan_to_null(equity_df.select("feed_id", "landed_at", *RAW_BAR_COLUMNS))


def get_watchlist_tickers(watchlist_df: DataFrame) -> DataFrame:
    """Return the watchlist's distinct non-null symbols as a ``ticker`` column."""
    return watchlist_df.select(col("symbol").alias("ticker")).dropna().distinct()


def create_tickers_df(spark: SparkSession, tickers: Iterable[str]) -> DataFrame:
    """Create a DataFrame with the given symbols, deduplicated, in a ``ticker`` column."""
    ticker_array = lit(sorted(set(tickers))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(ticker_array).alias("ticker"))


def filter_by_date_range(feed_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the raw bars with a trade date between ``start`` and ``end``, inclusive."""
    bar_ts = col("bar_ts")
    return to_raw_bars(
        feed_df.filter(
            (bar_ts >= trading_day_start_utc(start))
            & (bar_ts < trading_day_start_utc(end + timedelta(days=1)))
        )
    )


def fill_missing_feed_ids(raw_df: DataFrame) -> DataFrame:
    """Fill each null ``feed_id`` with a synthetic ID hashed from the bar's values, and flag those rows in ``lacks_id``."""
    flagged_df = raw_df.withColumn("lacks_id", col("feed_id").isNull())
    if raw_df.schema["feed_id"].dataType != PRICE_FEED["feed_id"].dataType:
        return flagged_df
    synthetic_id = (
        shiftrightunsigned(xxhash64(*BAR_VALUE_COLUMNS), 2) + FIRST_SYNTHETIC_ID
    )
    return flagged_df.withColumn("feed_id", coalesce("feed_id", synthetic_id))


def filter_by_tickers(raw_df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Return the raw bars whose ticker exactly matches one in ``tickers_df``."""
    return join_skewed(raw_df, tickers_df, ["ticker"], "left_semi", spread_by="feed_id")


def fetch_bars(
    feed_df: DataFrame, tickers_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the raw bars for the given tickers and trade date range, keeping duplicates."""
    return filter_by_tickers(filter_by_date_range(feed_df, start, end), tickers_df)


def union_batches(spark: SparkSession, batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches of raw bars, keeping duplicates. With no batches, return an empty DataFrame with the raw bar schema."""
    if not batches:
        return to_raw_bars(spark.createDataFrame([], PRICE_FEED))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
