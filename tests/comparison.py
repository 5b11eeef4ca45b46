"""Helpers for comparing Spark query results with DuckDB results on the same tables."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.builders import INPUT_TABLES

Query = Callable[[SparkSession, str], DataFrame]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


@contextmanager
def running(
    spark: SparkSession, folder: str, queries: Iterable[Query], **settings: str
) -> Iterator[dict[Query, Future]]:
    """Run the queries concurrently, each in its own session, since planning dominates runtime on small tables."""

    def run_query(query: Query) -> pa.Table:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return query(session, folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def assert_same_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the rows match on the columns of ``expected``, ignoring row order and floating-point error."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        def sort_key(value: object) -> tuple:
            return value is None, (
                f"{value + 0.0:.8g}" if isinstance(value, float) else value
            )

        return sorted(rows, key=lambda row: list(map(sort_key, row)))

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sort_rows(
        zip(*(actual[name].to_pylist() for name in expected.columns), strict=True)
    )
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    assert [
        (a, e)
        for a, e in zip(actual_rows, expected_rows, strict=True)
        if not all(map(values_match, a, e))
    ][:3] == []
