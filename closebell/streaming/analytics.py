"""Streaming analytics over fact rows. Rows may arrive out of order, and late data is never dropped."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod

from closebell.operators.indicators import technicals
from closebell.operators.sectors import (
    RETURN_TERMS,
    WEEK_KEYS,
    final_performance_aggs,
    with_intraday_return,
)
from closebell.operators.snapshot import STOCK_ATTRIBUTES, compute_stock_measures
from closebell.operators.star import join_calendar, with_stock_attributes
from closebell.schemas import DATE, DOUBLE, INT, LONG, PRICE, STRING, make_schema
from closebell.settings import RETURN_LAGS, SMA_LENGTHS
from closebell.sources.scratch import cached
from closebell.sources.stored_table import StoredTable
from closebell.sources.warehouse import Tables
from closebell.streaming.job import StreamJob, compact_small_files

SECTOR_WEEKLY_SCHEMA = make_schema(
    sector=STRING,
    year=INT,
    week_number=INT,
    avg_daily_return_pct=DOUBLE,
    total_volume=LONG,
    stocks_in_sector=LONG,
)
NUM_STOCK_BUCKETS = 256
CLOSES_SCHEMA = make_schema(bucket=INT, stock_id=LONG, trade_date=DATE, close=PRICE)
INDICATORS_SCHEMA = make_schema(
    ticker=STRING,
    as_of=DATE,
    data_points=LONG,
    latest_close=PRICE,
    **{f"sma_{n}": DOUBLE for n in SMA_LENGTHS},
    trend_vs_sma_50=STRING,
    **dict.fromkeys(RETURN_LAGS, DOUBLE),
    annualized_volatility_pct=DOUBLE,
    max_drawdown_pct=DOUBLE,
)


def build_snapshot_job(
    facts_df: DataFrame, dimensions: Tables, target: StoredTable, as_of: date
) -> StreamJob:
    """Build a job that maintains the snapshot for every stock that has bars.

    The state is one fixed-size row per stock and is valid only for this ``as_of``; another date needs a new checkpoint.
    """

    def write_batch(updates_df: DataFrame, label: str) -> None:
        target.upsert(
            with_stock_attributes(updates_df, dimensions.stocks(), *STOCK_ATTRIBUTES),
            ["ticker"],
            label,
        )

    return StreamJob(
        compute_stock_measures(join_calendar(facts_df, dimensions.calendar()), as_of),
        write_batch,
        "update",
        stateful=True,
    )


def build_sector_weekly_job(
    facts_df: DataFrame, dimensions: Tables, target: StoredTable
) -> StreamJob:
    """Build a job that maintains weekly sector performance.

    Distinct stocks are counted by deduplicating bars per stock and week. That state is keyed by stock, so each
    sector's aggregation state is only a few sums rather than a set of stocks.
    """
    bars_df = join_calendar(facts_df, dimensions.calendar()).join(
        dimensions.stocks().select("stock_id", "sector"), "stock_id"
    )
    return_count = col("return_pct").isNotNull().cast("long").alias("returns")
    measures_df = with_intraday_return(bars_df).select(
        "sector", *WEEK_KEYS, *RETURN_TERMS, return_count, "volume"
    )
    stock_weeks_df = bars_df.select("sector", *WEEK_KEYS, "stock_id").dropDuplicates(
        ["stock_id", *WEEK_KEYS]
    )
    weekly_df = (
        measures_df.unionByName(stock_weeks_df, allowMissingColumns=True)
        .groupBy("sector", *WEEK_KEYS)
        .agg(*final_performance_aggs(), count("stock_id").alias("stocks_in_sector"))
    )

    def write_batch(updates_df: DataFrame, label: str) -> None:
        target.upsert(updates_df, ["sector", *WEEK_KEYS], label)

    return StreamJob(weekly_df, write_batch, "update", stateful=True)


def build_indicators_job(
    facts_df: DataFrame,
    dimensions: Tables,
    closes_table: StoredTable,
    target: StoredTable,
) -> StreamJob:
    """Build a job that recomputes and upserts the indicators of the stocks in each micro-batch.

    A late bar shifts every later position in its series, so the full history is needed. Bars are appended to
    ``closes_table`` because a state store would rewrite the whole series for each new bar. The table is sorted
    by a hash bucket of the stock id, so each batch's scan skips unaffected buckets.
    """
    bucket = pmod(F.hash("stock_id"), lit(NUM_STOCK_BUCKETS))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        appended_df = closes_table.append(
            batch_df.withColumn("bucket", bucket).orderBy("bucket", "stock_id"), label
        )
        affected_buckets = appended_df.agg(collect_set("bucket")).first()[0]
        candidates_df = closes_table.read().filter(col("bucket").isin(affected_buckets))
        series_df = candidates_df.join(
            appended_df.select("stock_id").distinct(), "stock_id", "left_semi"
        )
        with cached(
            with_stock_attributes(technicals(series_df), dimensions.stocks(), "ticker")
        ) as indicators_df:
            target.upsert(indicators_df, ["ticker"], label)
        compact_small_files(closes_table, "bucket", "stock_id")

    return StreamJob(
        join_calendar(facts_df, dimensions.calendar()).select(
            "stock_id", "trade_date", "close"
        ),
        write_batch,
    )
