"""Represent each stock's daily returns over the last year as a vector with one element per trading day."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    size,
    struct,
    unix_date,
)

from closebell.functions.dates import in_trailing_days
from closebell.functions.matrices import to_vectors, normalize_rows
from closebell.operators.indicators import compute_daily_returns
from closebell.operators.star import with_stock_attributes
from closebell.settings import YEAR_DAYS
from closebell.sources.scratch import materialize

MIN_RETURNS = 120

# Returns are clipped at this multiple of the stock's mean absolute return.
_OUTLIER_DAMPING = 3.0


@dataclass(frozen=True)
class ReturnSeries:
    """``stocks`` has one row per stock with enough returns; ``days`` holds the sorted trading days as epoch days."""

    stocks: DataFrame
    days: list[int]

    def varying(self) -> DataFrame:
        """Return the stocks with a non-constant series, treating missing days as zero returns."""
        min_return = array_min("returns")
        max_return = array_max("returns")
        has_missing_days = size("returns") < len(self.days)
        return self.stocks.filter(
            (min_return < max_return) | (has_missing_days & (max_return != 0))
        )

    def standardized(self) -> DataFrame:
        """Return ``ticker``, ``sector`` and a ``vector`` whose dot products are correlations. Drops constant series."""
        vector = self._vector(
            lambda matrix: matrix - matrix.mean(axis=1, keepdims=True)
        )
        return self.varying().select("ticker", "sector", vector)

    def damped(self) -> DataFrame:
        """Return ``ticker``, ``sector`` and a unit ``vector``, clipped so outliers such as splits cannot dominate."""

        def clip_outliers(matrix: np.ndarray) -> np.ndarray:
            nonzero_counts = np.maximum(
                np.count_nonzero(matrix, axis=1, keepdims=True), 1
            )
            limit = (
                _OUTLIER_DAMPING
                * np.abs(matrix).sum(axis=1, keepdims=True)
                / nonzero_counts
            )
            return np.clip(matrix, -limit, limit)

        return self.stocks.select("ticker", "sector", self._vector(clip_outliers))

    def _vector(self, transform: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Zero-fill missing days, apply ``transform`` to the return matrix and scale each row to unit length."""
        trading_days = np.array(self.days)

        @arrow_udf("array<double>")
        def dense_vector_udf(days: pa.Array, returns: pa.Array) -> pa.Array:
            row_idx = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
            matrix = np.zeros((len(days), len(trading_days)))
            matrix[
                row_idx, np.searchsorted(trading_days, days.flatten().to_numpy())
            ] = returns.flatten().to_numpy()
            return to_vectors(normalize_rows(transform(matrix)))

        return dense_vector_udf("days", "returns").alias("vector")


def build_return_series(
    bars: DataFrame, stocks: DataFrame, as_of: date, min_returns: int = MIN_RETURNS
) -> ReturnSeries:
    """Materialize the last year's returns per stock. Only the days (at most a year) are collected to the driver."""
    returns = compute_daily_returns(bars.filter(col("trade_date") <= as_of)).filter(
        in_trailing_days(as_of, YEAR_DAYS)
    )
    entries = collect_list(struct(unix_date("trade_date").alias("day"), "daily_return"))
    grouped = returns.groupBy("stock_id").agg(
        entries["day"].alias("days"), entries["daily_return"].alias("returns")
    )
    stock_returns = materialize(
        with_stock_attributes(grouped, stocks, "ticker", "sector"), "returns"
    )
    days = (
        stock_returns.select(explode("days").alias("day"))
        .agg(collect_set("day"))
        .first()[0]
    )
    return ReturnSeries(stock_returns.filter(size("days") >= min_returns), sorted(days))
