"""Default parameters for the warehouse and its analytics. Callers can override them through function arguments."""

from datetime import date, timedelta

# Feed settings. Only the equity series is loaded, and bar timestamps are the exchange's local midnight expressed in UTC.
EQUITY_SERIES = "EQ"
EXCHANGE_UTC_OFFSET = timedelta(hours=5, minutes=30)
MAX_DAILY_MOVE = 0.5

# Ingestion and maintenance periods, in calendar days.
LOOKBACK_DAYS = 7
BACKFILL_DAYS = 90
ERROR_RETENTION_DAYS = 90
MAX_JOB_DAYS = 3650
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# Jobs that append to a table compact its small files once it has more than this many parts.
MAX_PARTS = 32

# Trailing windows in calendar days. Both bounds are inclusive, so a 30-day window covers 31 dates.
MONTH_DAYS = 30
YEAR_DAYS = 365
HISTORY_DAYS = 90
TECHNICALS_DAYS = 400

# Indicator window lengths, in bars.
REPORT_SMA_LENGTHS = (7, 30)
SMA_LENGTHS = (20, 50, 200)
TREND_SMA_LENGTH = 50
RETURN_LAGS = {"return_1m_pct": 21, "return_3m_pct": 63, "return_6m_pct": 126}
BARS_PER_YEAR = 252

# Volume counts as a spike when it is more than this many standard deviations above the mean.
VOLUME_Z_SCORE_THRESHOLD = 2

# Health check thresholds.
MAX_STALENESS_DAYS = 5
MIN_FACT_ROWS = 100
ERROR_WARN_ROWS = 100


def validate_job_days(days: int, label: str) -> None:
    """Raise ``ValueError`` if a backfill length or retention period is outside the allowed range."""
    if not 1 <= days <= MAX_JOB_DAYS:
        raise ValueError(
            f"{label} must be between 1 and {MAX_JOB_DAYS} days, got {days}"
        )
