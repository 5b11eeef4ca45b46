"""Exponential moving averages (EMAs).

An EMA is recursive, so it cannot be expressed as a window aggregate. Spark partitions and sorts the bars by
stock, and NumPy then applies the recurrence one bar at a time, vectorized across all series in an Arrow batch.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebell.functions.exact import TICKS_PER_UNIT, from_ticks
from closebell.operators.indicators import get_close_series
from closebell.schemas import DATE, DOUBLE, LONG, STRING, make_schema
from closebell.settings import SMA_LENGTHS


def compute_exponential_averages(
    bars: DataFrame, stocks: DataFrame, lengths: Sequence[int] = SMA_LENGTHS
) -> DataFrame:
    """Compute ``ema_<n>`` for every bar, seeded with the stock's first close and using smoothing factor 2/(n+1)."""
    ema_cols = [f"ema_{n}" for n in lengths]
    alphas = 2 / (np.array(lengths) + 1)

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_stock_id = prev_emas = None
        for batch in batches:
            stock_ids = batch["stock_id"].to_numpy()
            emas = np.outer(
                batch["ticks"].to_numpy() / TICKS_PER_UNIT, np.ones_like(alphas)
            )
            if stock_ids[0] == prev_stock_id:
                emas[0] = alphas * emas[0] + (1 - alphas) * prev_emas
            has_next = np.append(stock_ids[:-1] == stock_ids[1:], False)
            indices = np.flatnonzero(~np.roll(has_next, 1))
            while len(indices := indices[has_next[indices]] + 1):
                emas[indices] = (
                    alphas * emas[indices] + (1 - alphas) * emas[indices - 1]
                )
            prev_stock_id, prev_emas = stock_ids[-1], emas[-1]
            yield pa.record_batch(
                [*batch.columns, *emas.T], names=[*batch.schema.names, *ema_cols]
            )

    # Join the ticker first, because Spark loses the partitioning information after mapInArrow.
    series = (
        get_close_series(bars)
        .repartition("stock_id")
        .join(stocks.select("stock_id", "ticker"), "stock_id")
    )
    sorted_series = series.select(
        "stock_id", "ticker", "trade_date", "ticks"
    ).sortWithinPartitions("stock_id", "trade_date")
    schema = make_schema(
        stock_id=LONG,
        ticker=STRING,
        trade_date=DATE,
        ticks=LONG,
        **dict.fromkeys(ema_cols, DOUBLE),
    )
    close = from_ticks(col("ticks")).alias("close")
    return sorted_series.mapInArrow(compute_emas, schema).select(
        "ticker", "trade_date", close, *ema_cols
    )
