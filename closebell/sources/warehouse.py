"""Table access for a read-only directory of Parquet datasets or a writable warehouse."""

from collections.abc import Iterable
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell.functions.dates import trailing_date_range
from closebell.operators.star import join_calendar
from closebell.schemas import DATE, STRING, TABLE_SCHEMAS, make_schema
from closebell.sources import filesystem
from closebell.sources.stored_table import StoredTable

_ORIGIN_FILE = "_origin"

_LOOKUP_COLUMNS = {"fact_prices": make_schema(ticker=STRING, trade_date=DATE).fields}


class Tables:
    """Read-only access to a directory that stores each table as a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.location}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stocks(self) -> DataFrame:
        """Read the stock dimension."""
        return self.read("dim_stock")

    def calendar(self) -> DataFrame:
        """Read the date dimension."""
        return self.read("dim_date")

    def facts(self, date_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the fact table, optionally filtered to ``date_ids``. The filter is pushed down for data skipping."""
        facts_df = self.read("fact_prices")
        if date_ids is None:
            return facts_df
        id_literals = ", ".join(f"{date_id:d}L" for date_id in sorted(date_ids))
        return facts_df.filter(
            f"date_id IN ({id_literals})" if id_literals else "false"
        )

    def bars(self) -> DataFrame:
        """Read all bars with their trade dates."""
        return join_calendar(self.facts(), self.calendar())

    def bars_between(self, start: date, end: date) -> DataFrame:
        """Read the bars from ``start`` to ``end``, inclusive.

        Date ids are not chronological, so the range's ids (at most one per day) are collected first.
        """
        dates_df = self.calendar().filter(col("full_date").between(start, end))
        return join_calendar(
            self.facts(row.date_id for row in dates_df.select("date_id").collect()),
            dates_df,
        )

    def recent_bars(self, as_of: date, days: int) -> DataFrame:
        """Read the bars from ``days`` before ``as_of`` through ``as_of``."""
        return self.bars_between(*trailing_date_range(as_of, days))


class Warehouse(Tables):
    """The writable tables under one location. Instances are stateless, so a warehouse can be reopened at any time."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        marker_path = f"{self.location}/{_ORIGIN_FILE}"
        self._origin = (
            Tables(spark, filesystem.read_text(spark, marker_path))
            if filesystem.exists(spark, marker_path)
            else None
        )

    @classmethod
    def copy_of(cls, spark: SparkSession, source_dir: str, location: str) -> Self:
        """Create a warehouse as a shallow clone of the tables in a read-only directory.

        The clone is copy-on-write: source files are read in place and all changes are written to ``location``.
        """
        filesystem.write_text(spark, f"{location}/{_ORIGIN_FILE}", str(source_dir))
        return cls(spark, location)

    def path(self, table_name: str) -> str:
        return f"{self.location}/{table_name}"

    def read(self, table_name: str) -> DataFrame:
        table = self.table(table_name)
        if not table.exists():
            raise FileNotFoundError(
                f"{self.location} has no table {table_name}; set the warehouse up first"
            )
        return table.read()

    def table(self, table_name: str) -> StoredTable:
        """Return a handle for reading and writing a table."""
        origin_path = self._origin.path(table_name) if self._origin else None
        if origin_path and not filesystem.exists(self.spark, origin_path):
            origin_path = None
        return StoredTable(
            self.spark,
            self.path(table_name),
            TABLE_SCHEMAS[table_name],
            origin_path,
            _LOOKUP_COLUMNS.get(table_name, ()),
        )
