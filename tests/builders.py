"""Builders for small synthetic test tables. Each row builder fills in default values and accepts overrides."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell import schemas
from closebell.schemas import (
    DATE,
    INT,
    LONG,
    PRICE,
    PRICE_COLUMNS,
    TIMESTAMP,
    make_schema,
)

TODAY = date(2026, 6, 30)
NAN = float("nan")
INPUT_TABLES = schemas.TABLE_SCHEMAS.keys() - schemas.DERIVED_SCHEMAS.keys()

BARS_SCHEMA = make_schema(
    stock_id=LONG,
    trade_date=DATE,
    **dict.fromkeys(PRICE_COLUMNS, PRICE),
    volume=LONG,
    created_at=TIMESTAMP,
    **dict.fromkeys(("year", "quarter", "month", "week_number"), INT),
)


def ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def make_timestamp(day: date, hour: int = 17, minute: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    price_columns = {field.name for field in schema if field.dataType == PRICE}
    decimal_rows = [
        {
            k: Decimal(str(v)) if k in price_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(decimal_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(table if len(table) else [], schema)


def write(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the rows in order as tuples, or as scalars if a single column is requested."""
    collected = [
        tuple(row[name] for name in columns or rows.columns) for row in rows.collect()
    ]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def sorted_values(rows: DataFrame, *columns: str) -> list:
    """Return the result of :func:`values`, sorted with nulls first."""

    def sort_key(row: object) -> list:
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else (row,))
        ]

    return sorted(values(rows, *columns), key=sort_key)


def make_stock(stock_id: int, ticker: str, **overrides) -> dict:
    attributes = {
        "company_name": f"{ticker} Ltd",
        "sector": "Metals",
        "exchange": "XQE",
        "is_active": True,
    }
    return {"stock_id": stock_id, "ticker": ticker, **attributes, **overrides}


STOCKS = [make_stock(1, "AAA"), make_stock(2, "BBB"), make_stock(3, "CCC", sector=None)]


def stocks(spark: SparkSession, rows: Sequence[dict] = STOCKS) -> DataFrame:
    return make_df(spark, schemas.DIM_STOCK, rows)


def date_id(day: date) -> int:
    """Return a surrogate key that decreases as the date increases."""
    return (date(2030, 1, 1) - day).days


def make_calendar_day(day: date, **overrides) -> dict:
    periods = {"year": day.year, "quarter": (day.month + 2) // 3, "month": day.month}
    return {
        "date_id": date_id(day),
        "full_date": day,
        "week_number": day.isocalendar().week,
        **periods,
        **overrides,
    }


def make_bar(
    day: date, close: float | None = 100, stock_id: int = 1, **overrides
) -> dict:
    """Build a stored price bar with both the fact table columns and the date dimension columns."""
    keys = {
        "price_id": stock_id * 10_000 + date_id(day),
        "stock_id": stock_id,
        "trade_date": day,
    }
    return {
        **make_calendar_day(day),
        **keys,
        **dict.fromkeys(PRICE_COLUMNS, close),
        "volume": 1000,
        **overrides,
    }


def make_price_series(closes: Sequence[float | None], stock_id: int = 1) -> list[dict]:
    """Build bars with the given closing prices on consecutive days ending today."""
    return [
        make_bar(ago(len(closes) - 1 - i), close, stock_id)
        for i, close in enumerate(closes)
    ]


def make_volume_series(volumes: Sequence[int | None], stock_id: int = 1) -> list[dict]:
    """Build bars with the given volumes on consecutive days ending today."""
    return [
        make_bar(ago(len(volumes) - 1 - i), stock_id=stock_id, volume=volume)
        for i, volume in enumerate(volumes)
    ]


def bars(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, BARS_SCHEMA, rows)


def delivery(
    feed_id: int = 1, symbol: str | None = "AAA", day: date = TODAY, **overrides
) -> dict:
    """Build a valid feed row that lands on its trading day."""
    timestamps = {
        "landed_at": make_timestamp(day),
        "bar_ts": make_timestamp(day - timedelta(days=1), 18, 30),
    }
    prices = {
        "open": 92.0,
        "high": 100.0,
        "low": 90.0,
        "close": 95.0,
        "prev_close": 94.0,
        "vwap": 95.0,
    }
    return {
        "feed_id": feed_id,
        "symbol": symbol,
        "series": "EQ",
        **timestamps,
        **prices,
        "volume": 10_000,
        **overrides,
    }


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.PRICE_FEED, rows)


def make_watchlist_entry(entry_id: int, symbol: str | None, **overrides) -> dict:
    attributes = {
        "company_name": f"{symbol} Ltd",
        "sector": "Metals",
        "exchange": "XQE",
    }
    return {"entry_id": entry_id, "symbol": symbol, **attributes, **overrides}


def watchlist(spark: SparkSession, *symbols: str | None) -> DataFrame:
    return make_df(
        spark,
        schemas.WATCHLIST,
        [make_watchlist_entry(i, symbol) for i, symbol in enumerate(symbols)],
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder``, defaulting to three stocks, a calendar up to today and no other rows."""
    defaults = {
        "dim_stock": STOCKS,
        "dim_date": [make_calendar_day(ago(days)) for days in range(500)],
    }
    for name, rows in (dict.fromkeys(INPUT_TABLES, ()) | defaults | tables).items():
        write(folder / f"{name}.parquet", schemas.TABLE_SCHEMAS[name], rows)
    return str(folder)
