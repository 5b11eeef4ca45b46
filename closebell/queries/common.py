"""Default reporting date and scratch storage helpers shared by the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebell.operators.star import join_calendar
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from closebell.sources.scratch import new_scratch_path
from closebell.sources.stored_table import StoredTable
from closebell.sources.warehouse import Warehouse

# Default reporting date for queries, and the time at which the daily jobs run on that date.
TODAY = date(2026, 6, 30)
NOW = datetime(2026, 6, 30, 16)


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse initialized with the tables in ``data_dir``."""
    return Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with no tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_standalone_table(spark: SparkSession, schema: StructType) -> StoredTable:
    """Create a scratch table outside any warehouse."""
    return StoredTable(spark, new_scratch_path(spark, "table"), schema)


def read_inserted_bars(warehouse: Warehouse, *id_columns: str) -> DataFrame:
    """Read back the bars inserted into the warehouse by ingest runs, including the given ID columns."""
    inserted = join_calendar(
        warehouse.table("fact_prices").read_added(), warehouse.calendar()
    )
    return inserted.join(
        warehouse.stocks().select("stock_id", "ticker"), "stock_id"
    ).select(*BAR_KEY, *id_columns, *BAR_VALUE_COLUMNS)
