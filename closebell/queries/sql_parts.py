"""SQL fragments shared by the ``*_SQL`` statements. Rounding uses 128-bit integers because DuckDB divides in doubles."""

LAST_30_DAYS = "trade_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'"
LAST_365_DAYS = "trade_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30'"
LAST_400_DAYS = "trade_date BETWEEN DATE '2025-05-26' AND DATE '2026-06-30'"
TICKER_WINDOW = "PARTITION BY ticker ORDER BY trade_date"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for exact division of operands with up to four decimal places, rounded half away from zero."""
    numerator, denominator = (
        f"(({operand})::DECIMAL(32, 4) * 10000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled_value = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::BIGINT"
    )
    return f"({unscaled_value} / {10**scale})" if scale else unscaled_value


def percent_change(old_price: str, new_price: str) -> str:
    """Build SQL for the percent change between two prices, rounded to two decimal places."""
    return rounded_quotient(f"(({new_price}) - ({old_price})) * 100", old_price, 2)


def is_spike(volume: str) -> str:
    """Build a predicate for ``volume`` > mean + 2 * stddev, using the baseline columns ``n``, ``s`` and ``q``."""
    excess = f"(n * {volume}::HUGEINT - s)"
    return f"(n >= 2 AND {excess} > 0 AND {excess} * {excess} * (n - 1) > 4 * n * (n * q - s * s))"


def volume_moments(over_clause: str = "") -> str:
    """Build SQL for the count, sum, sum of squares, mean and sample stddev of ``volume``, per group or window."""
    return (
        f"count(volume) {over_clause} AS n, sum(volume) {over_clause} AS s, sum(volume::HUGEINT * volume) {over_clause} AS q, "
        f"avg(volume) {over_clause} AS mean, stddev_samp(volume) {over_clause} AS deviation"
    )


def moving_average(
    window_size: int, scale: int, window_spec: str = TICKER_WINDOW
) -> str:
    """Build SQL for the mean of the last ``window_size`` closes, allowing partial windows."""
    over_clause = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
    return rounded_quotient(
        f"sum(close) {over_clause}", f"count(*) {over_clause}", scale
    )


def indicators(relation: str, partition_key: str) -> str:
    """Build a subquery that adds all indicators to each row of ``relation``, partitioned by ``partition_key``."""
    window_spec = f"PARTITION BY {partition_key} ORDER BY trade_date"
    sma_exprs = (
        f"if(data_points >= {n}, {moving_average(n, 4, window_spec)}, NULL) AS sma_{n}"
        for n in (20, 50, 200)
    )
    lags = {"1m": 21, "3m": 63, "6m": 126}
    return_exprs = (
        f"{percent_change(f'lag(close, {n}) OVER w', 'close')} AS return_{period}_pct"
        for period, n in lags.items()
    )
    return f"""(
    SELECT *, CASE WHEN close >= sma_50::DECIMAL(12, 4) THEN 'above' WHEN sma_50 IS NOT NULL THEN 'below' END AS trend
    FROM (
        SELECT *, {", ".join(sma_exprs)}, {", ".join(return_exprs)},
               round(stddev_samp(daily_return) OVER w * sqrt(252) * 100, 2) AS annualized_volatility_pct,
               min(if(peak > 0, {percent_change("peak", "close")}, 0)) OVER w AS max_drawdown_pct
        FROM (
            SELECT *, row_number() OVER v AS data_points, lead(trade_date) OVER v IS NULL AS is_last,
                   close / nullif(lag(close) OVER v, 0) - 1 AS daily_return, max(close) OVER v AS peak
            FROM {relation} WINDOW v AS ({window_spec})
        ) WINDOW w AS ({window_spec})
    ))"""


INDICATOR_COLUMNS = """close AS latest_close, sma_20, sma_50, sma_200, trend AS trend_vs_sma_50,
    return_1m_pct, return_3m_pct, return_6m_pct, annualized_volatility_pct, max_drawdown_pct"""

Z_SCORE = "round(((volume - mean) / nullif(deviation, 0))::DECIMAL(30, 10), 2)::DOUBLE"

MEAN_INTRADAY_RETURN = (
    "round(avg((close - open) * 100 / nullif(open, 0))::DECIMAL(33, 13), 2)::DOUBLE"
)

STORED_VALUES = ", ".join(
    [
        *(
            f"{name}::VARCHAR::DECIMAL(12, 4) AS {name}"
            for name in ("open", "high", "low", "close", "vwap")
        ),
        "volume",
    ]
)

BARS_CTE = """bars AS (
    SELECT f.*, ticker, company_name, sector, is_active, full_date AS trade_date, year, quarter, month, week_number
    FROM fact_prices f JOIN dim_stock USING (stock_id) JOIN dim_date USING (date_id)
)"""

RETURNS_CTE = f"""returns AS (
    SELECT ticker, sector, trade_date, close / lag(close) OVER ({TICKER_WINDOW}) - 1 AS r
    FROM bars WHERE close > 0 QUALIFY r IS NOT NULL
)"""

MOVERS_CTE = f"""movers AS (
    SELECT ticker, company_name, sector, arg_min(close, trade_date) AS close_30d_ago,
           arg_max(close, trade_date) AS close_today, {percent_change("close_30d_ago", "close_today")} AS return_30d_pct
    FROM bars WHERE {LAST_30_DAYS} GROUP BY ticker, company_name, sector
)"""

BASELINES_CTE = f"baselines AS (SELECT ticker, {volume_moments()} FROM bars WHERE {LAST_30_DAYS} GROUP BY ticker)"

SNAPSHOT_CTE = f"""{MOVERS_CTE}, {BASELINES_CTE}, snapshot AS (
    SELECT ticker, d.company_name, d.sector, latest_date, latest_close, latest_vwap, latest_volume, high_52w, low_52w,
           {rounded_quotient("s", "n", 0)} AS avg_vol_30d, return_30d_pct
    FROM dim_stock d
    LEFT JOIN (
        SELECT ticker, trade_date AS latest_date, close AS latest_close, vwap AS latest_vwap, volume AS latest_volume
        FROM bars WHERE trade_date <= DATE '2026-06-30' QUALIFY row_number() OVER ({TICKER_WINDOW} DESC) = 1
    ) USING (ticker)
    LEFT JOIN (
        SELECT ticker, max(high) AS high_52w, min(low) AS low_52w FROM bars WHERE {LAST_365_DAYS} GROUP BY ticker
    ) USING (ticker)
    LEFT JOIN baselines USING (ticker)
    LEFT JOIN movers USING (ticker)
)"""

_FEED_PRICE_COLUMNS = ("open", "high", "low", "close", "prev_close", "vwap")

FEED_CTE = f"""feed AS (
    SELECT *, CASE WHEN close IS NULL THEN 'NULL_CLOSE' WHEN close <= 0 THEN 'INVALID_PRICE'
                   WHEN high < low THEN 'OHLC_INVALID'
                   WHEN abs(close / nullif(prev_close, 0) - 1) > 0.5 THEN 'PRICE_ANOMALY' END AS error_type
    FROM (
        SELECT feed_id, landed_at, symbol AS ticker, (bar_ts + INTERVAL 330 MINUTE)::DATE AS trade_date,
               {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _FEED_PRICE_COLUMNS)}, volume
        FROM price_feed WHERE series = 'EQ'
    )
), valid AS (
    SELECT * FROM feed WHERE error_type IS NULL AND ticker IS NOT NULL AND trade_date IS NOT NULL
), feed_bars AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY feed_id) = 1
)"""

IN_WATCHLIST = "ticker IN (SELECT symbol FROM watchlist)"


def select_insertable_rows(relation: str) -> str:
    """Build a subquery of rows that match both dimensions and are not in the fact table, with keys and cast values."""
    return f"""(
    SELECT * FROM (
        SELECT ticker, trade_date, stock_id, date_id, {STORED_VALUES}
        FROM {relation} JOIN dim_stock USING (ticker) JOIN dim_date ON full_date = trade_date
    ) ANTI JOIN fact_prices USING (stock_id, date_id))"""


def health_checks(bars: str, error_count: str) -> str:
    """Build a subquery that runs the six data quality checks on ``bars`` and an error log of ``error_count`` rows."""
    return f"""(
    SELECT position, name, measured,
           CASE WHEN name = 'error_rate' THEN if(measured > 100, 'WARN', 'PASS')
                WHEN name = 'freshness' THEN if(measured <= 5, 'PASS', 'FAIL')
                WHEN name = 'row_volume' THEN if(measured < 100, 'FAIL', 'PASS')
                ELSE if(measured > 0, 'FAIL', 'PASS') END AS status
    FROM (
        SELECT 1 AS position, 'freshness' AS name, DATE '2026-06-30' - max(trade_date) AS measured FROM {bars}
        UNION ALL SELECT 2, 'row_volume', count(*) FROM {bars}
        UNION ALL SELECT 3, 'completeness', count(*) FROM dim_stock ANTI JOIN {bars} USING (ticker) WHERE is_active
        UNION ALL SELECT 4, 'duplicates', count(*) FROM (
            SELECT 1 FROM {bars} GROUP BY ticker, trade_date HAVING count(*) > 1)
        UNION ALL SELECT 5, 'price_sanity', count(*) FROM {bars} WHERE close <= 0 OR high < low
        UNION ALL SELECT 6, 'error_rate', {error_count}
    ))"""
