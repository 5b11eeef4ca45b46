"""Explicit schemas for the inputs and warehouse tables. Readers never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 4)

PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "trade_date")
RAW_BAR_COLUMNS = (
    *BAR_KEY,
    "open",
    "high",
    "low",
    "close",
    "prev_close",
    "vwap",
    "volume",
)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_FEED = make_schema(
    feed_id=LONG,
    landed_at=TIMESTAMP,
    symbol=STRING,
    series=STRING,
    bar_ts=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    prev_close=DOUBLE,
    vwap=DOUBLE,
    volume=LONG,
    remark=STRING,
)

FEED_FILES = make_schema(
    file_id=LONG, file_name=STRING, landed_at=TIMESTAMP, content=STRING
)

WATCHLIST = make_schema(
    entry_id=LONG, symbol=STRING, company_name=STRING, sector=STRING, exchange=STRING
)

LOOKUP_REQUESTS = make_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    kind=STRING,
    ticker=STRING,
    from_date=DATE,
    to_date=DATE,
    lookback_days=INT,
)

DIM_STOCK = make_schema(
    stock_id=LONG,
    ticker=STRING,
    company_name=STRING,
    sector=STRING,
    exchange=STRING,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
)

DIM_DATE = make_schema(
    date_id=LONG,
    full_date=DATE,
    day_of_week=STRING,
    week_number=INT,
    month=INT,
    quarter=INT,
    year=INT,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

FACT_PRICES = make_schema(
    price_id=LONG,
    stock_id=LONG,
    date_id=LONG,
    **dict.fromkeys(PRICE_COLUMNS, PRICE),
    volume=LONG,
    created_at=TIMESTAMP,
)

ERROR_LOG = make_schema(
    error_id=LONG,
    run_id=LONG,
    ticker=STRING,
    trade_date=DATE,
    raw_data=STRING,
    error_type=STRING,
    error_detail=STRING,
    logged_at=TIMESTAMP,
)

# Metrics and status reported when a run completes.
RUN_COMPLETION_COLUMNS = {
    "tickers_fetched": LONG,
    "rows_fetched": LONG,
    "rows_inserted": LONG,
    "rows_rejected": LONG,
    "duration_seconds": DOUBLE,
    "status": STRING,
    "error_message": STRING,
}

INGEST_RUNS = make_schema(
    run_id=LONG, run_timestamp=TIMESTAMP, **RUN_COMPLETION_COLUMNS
)

RUN_REPORTS = make_schema(
    report_id=LONG, run_id=LONG, reported_at=TIMESTAMP, **RUN_COMPLETION_COLUMNS
)

STOCK_SNAPSHOT = make_schema(
    ticker=STRING,
    company_name=STRING,
    sector=STRING,
    latest_date=DATE,
    latest_close=PRICE,
    latest_vwap=PRICE,
    latest_volume=LONG,
    high_52w=PRICE,
    low_52w=PRICE,
    avg_vol_30d=LONG,
    return_30d_pct=DOUBLE,
)

# file_id is the numeric ID for files read from a table, or the path for files read from a directory.
SKIPPED_INPUT = make_schema(
    file_id=STRING, file_name=STRING, line_number=LONG, reason=STRING, raw_text=STRING
)

ADJUSTED_PRICES = make_schema(
    ticker=STRING,
    trade_date=DATE,
    event=STRING,
    factor=DOUBLE,
    **{f"adj_{name}": DOUBLE for name in BAR_VALUE_COLUMNS},
)

CORE_TABLES = ("dim_stock", "dim_date", "fact_prices", "error_log", "ingest_runs")
SNAPSHOT_TABLE = "mv_stock_snapshot"
MISSING_TICKERS_TABLE = "missing_tickers"
SKIPPED_INPUT_TABLE = "skipped_input"
ADJUSTED_PRICES_TABLE = "adjusted_prices"

# Derived tables that jobs write to the warehouse.
DERIVED_SCHEMAS = {
    SNAPSHOT_TABLE: STOCK_SNAPSHOT,
    MISSING_TICKERS_TABLE: make_schema(ticker=STRING),
    SKIPPED_INPUT_TABLE: SKIPPED_INPUT,
    ADJUSTED_PRICES_TABLE: ADJUSTED_PRICES,
}

TABLE_SCHEMAS = {
    "price_feed": PRICE_FEED,
    "feed_files": FEED_FILES,
    "watchlist": WATCHLIST,
    "lookup_requests": LOOKUP_REQUESTS,
    "run_reports": RUN_REPORTS,
    "dim_stock": DIM_STOCK,
    "dim_date": DIM_DATE,
    "fact_prices": FACT_PRICES,
    "error_log": ERROR_LOG,
    "ingest_runs": INGEST_RUNS,
    **DERIVED_SCHEMAS,
}
