"""Error log operators: serialize rejected rows, parse them back, and track their recovery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DecimalType

from closebell.functions.barrier import expand_struct_once
from closebell.functions.dates import timestamp_ntz_literal
from closebell.functions.text import format_plain_decimal
from closebell.operators.joins import prefilter_by_keys
from closebell.operators.validation import (
    INVALID_PRICE,
    NULL_CLOSE,
    OHLC_INVALID,
    PRICE_OVERFLOW,
    daily_move,
    nan_to_null,
)
from closebell.schemas import BAR_KEY, DOUBLE, RAW_BAR_COLUMNS, STRING, make_schema

# Schema of a rejected row's JSON payload, one key per raw bar column. Some writers serialize volume as e.g. 100.0.
PAYLOAD_SCHEMA = make_schema(
    ticker=STRING,
    Date=STRING,
    Open=DOUBLE,
    High=DOUBLE,
    Low=DOUBLE,
    Close=DOUBLE,
    prev_close=DOUBLE,
    vwap=DOUBLE,
    Volume=DecimalType(19, 0),
)


def serialize_payload() -> Column:
    """Serialize a raw bar to a JSON object, keeping null fields."""
    fields = (
        col(column).alias(key)
        for column, key in zip(RAW_BAR_COLUMNS, PAYLOAD_SCHEMA.names, strict=True)
    )
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def error_detail() -> Column:
    """Return the error message for a rejected row's ``error_type``."""
    error_type = col("error_type")
    close, high, low = (
        format_plain_decimal(col(name)) for name in ("close", "high", "low")
    )
    return (
        when(error_type == NULL_CLOSE, "Close price is null")
        .when(error_type == INVALID_PRICE, format_string("Close price is %s", close))
        .when(
            error_type == OHLC_INVALID, format_string("High (%s) < Low (%s)", high, low)
        )
        .when(error_type == PRICE_OVERFLOW, "A price is too large to store")
        .otherwise(
            format_string("Close moved %.1f%% from previous close", daily_move() * 100)
        )
    )


def build_error_records(rejects: DataFrame, run_id: int) -> DataFrame:
    """Convert rejected rows to error log records. ``error_id`` and ``logged_at`` are assigned later."""
    if "prev_close" not in rejects.columns:
        rejects = rejects.withColumn("prev_close", lit(None).cast(DOUBLE))
    return rejects.select(
        lit(run_id).cast("long").alias("run_id"),
        *BAR_KEY,
        serialize_payload().alias("raw_data"),
        "error_type",
        error_detail().alias("error_detail"),
    )


def parse_quarantined_bars(errors: DataFrame) -> DataFrame:
    """Parse payloads into raw bars, skipping corrupt ones. ``error_id`` becomes ``feed_id``, the ordering column."""
    schema = make_schema(
        **{field.name: field.dataType for field in PAYLOAD_SCHEMA}, _unreadable=STRING
    )
    options = {"columnNameOfCorruptRecord": "_unreadable", "allowSingleQuotes": "false"}
    parsed = errors.select(
        "error_id", expand_struct_once(from_json("raw_data", schema, options))
    )
    well_formed = (
        parsed.filter(col("_unreadable").isNull())
        .drop("_unreadable")
        .dropna("all", subset=PAYLOAD_SCHEMA.names)
    )
    casts = {
        "trade_date": col("trade_date").try_cast("date"),
        "volume": col("volume").try_cast("long"),
    }
    return nan_to_null(well_formed.toDF("feed_id", *RAW_BAR_COLUMNS).withColumns(casts))


def is_expired(cutoff: datetime) -> Column:
    """Return whether an error was logged strictly before ``cutoff``. Rows with a null ``logged_at`` never expire."""
    return col("logged_at").isNotNull() & (
        col("logged_at") < timestamp_ntz_literal(cutoff)
    )


def summarize_reject_recovery(
    errors: DataFrame, bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Summarize each rejected bar: how often and when it was logged, and whether a valid bar is now stored."""
    errors_per_run = (
        errors.dropna(subset=list(BAR_KEY))
        .groupBy(*BAR_KEY, "run_id")
        .agg(
            count("*").alias("times_logged"),
            F.min(struct("error_id", "error_type")).alias("earliest"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    errors_per_bar = errors_per_run.groupBy(*BAR_KEY).agg(
        F.sum("times_logged").alias("times_logged"),
        count("run_id").alias("runs"),
        F.min("earliest")["error_type"].alias("first_error_type"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("last_logged_at").alias("last_logged_at"),
    )
    join_keys = ["stock_id", "trade_date"]
    stock_ids = stocks.select("ticker", "stock_id")
    error_keys = errors.select(*BAR_KEY)
    stored_bars = prefilter_by_keys(
        bars,
        error_keys.join(stock_ids, "ticker").select(*join_keys),
        bounded_by=error_keys,
    )
    return (
        errors_per_bar.join(stock_ids, "ticker", "left")
        .join(
            stored_bars.select(*join_keys, col("close").alias("stored_close")),
            join_keys,
            "left",
        )
        .select(
            *errors_per_bar.columns,
            col("stored_close").isNotNull().alias("recovered"),
            "stored_close",
        )
    )
