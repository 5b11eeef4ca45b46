"""Read API for querying a single stock or ranking.

Queries return DataFrames; pass them to :func:`closebell.sources.export.to_json_compatible` for JSON-native values.
To process a batch of requests in one job, use :mod:`closebell.operators.lookups`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from closebell.functions.dates import exchange_now, trailing_date_range
from closebell.operators import indicators, movers, sectors
from closebell.schemas import BAR_VALUE_COLUMNS, SNAPSHOT_TABLE
from closebell.settings import HISTORY_DAYS, MONTH_DAYS, TECHNICALS_DAYS
from closebell.sources.warehouse import Tables


class UnknownTicker(LookupError):
    """Raised when a ticker is not in the stock dimension."""


class MarketDataClient:
    """Client for querying the warehouse as of ``today``, which defaults to the current exchange date."""

    def __init__(self, tables: Tables, today: date | None = None):
        self.tables = tables
        self.today = today or exchange_now().date()

    def quote(self, ticker: str) -> DataFrame:
        """A stock's row in the stored snapshot. Case does not matter, and an unknown ticker gives no row."""
        return (
            self.tables.read(SNAPSHOT_TABLE)
            .filter(col("ticker") == ticker.upper())
            .drop("avg_vol_30d")
        )

    def report(self, ticker: str, start: date, end: date) -> DataFrame:
        """Return a stock's bars in date order with 7-bar and 30-bar moving averages. The ticker must match exactly."""
        stock_id = self._stock_id(ticker)
        if stock_id is None:
            raise UnknownTicker(ticker)
        return self._report(stock_id, start, end)

    def history(
        self, ticker: str, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """:meth:`report`, by default of the last 90 days. Case does not matter, and an unknown ticker gives no rows."""
        end = end or self.today
        return self._report(
            self._stock_id(ticker.upper()),
            start or end - timedelta(days=HISTORY_DAYS),
            end,
        )

    def technicals(
        self, ticker: str, lookback_days: int = TECHNICALS_DAYS
    ) -> DataFrame:
        """Return a stock's indicators over the lookback window; empty if it is unknown or has no bars in range."""
        bars = self._bars(
            self._stock_id(ticker.upper()),
            *trailing_date_range(self.today, lookback_days)
        )
        request_columns = (
            lit(ticker.upper()).alias("ticker"),
            lit(lookback_days).alias("lookback_days"),
        )
        return (
            indicators.technicals(bars).select(*request_columns, "*").drop("stock_id")
        )

    def top_movers(self, limit: int = 10) -> DataFrame:
        """Return the stocks with the highest 30-day returns, computed from current bars rather than the snapshot."""
        movers_df = movers.compute_movers(
            self.tables.recent_bars(self.today, MONTH_DAYS), self.tables.stocks()
        )
        return movers.top_movers(movers_df, limit)

    def sector_performance(self) -> DataFrame:
        """Compute the return, volume and stock count per sector and week, latest week first."""
        return sectors.sort_weekly_performance(
            sectors.compute_weekly_performance(self.tables.bars(), self.tables.stocks())
        )

    def _stock_id(self, ticker: str) -> int | None:
        row = (
            self.tables.stocks()
            .filter(col("ticker") == ticker)
            .select("stock_id")
            .first()
        )
        return None if row is None else row.stock_id

    def _bars(self, stock_id: int | None, start: date, end: date) -> DataFrame:
        return self.tables.bars_between(start, end).filter(
            col("stock_id") == lit(stock_id)
        )

    def _report(self, stock_id: int | None, start: date, end: date) -> DataFrame:
        bars = self._bars(stock_id, start, end).select(
            "stock_id", "trade_date", *BAR_VALUE_COLUMNS
        )
        # The moving-average window already puts this stock's bars in one partition, so no global sort is needed.
        return (
            indicators.with_report_averages(bars)
            .drop("stock_id")
            .sortWithinPartitions("trade_date")
        )
