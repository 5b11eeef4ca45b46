"""Generate a full set of small synthetic input tables filled with edge cases.

The only guarantees are unique IDs and non-null required columns. Values are drawn from short lists so that
ties, zeros and rounding midpoints are common. The data includes future-dated bars, negative IDs and calendar gaps.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from closebell.operators.quarantine import PAYLOAD_SCHEMA
from closebell.operators.validation import ERROR_TYPES
from closebell.schemas import RUN_COMPLETION_COLUMNS, PRICE_COLUMNS
from closebell.sources.feed_files import COLUMN_HEADERS
from tests.builders import (
    NAN,
    TODAY,
    ago,
    make_timestamp,
    make_bar,
    make_calendar_day,
    make_watchlist_entry,
    make_stock,
    write_tables,
)

# The last two tickers sort differently by code point than by UTF-16 code unit.
STORED_TICKERS = [
    "AAA",
    "aaa",
    " AAA",
    "",
    "B&B",
    "C-1",
    "DDD",
    "ÉÉ",
    "GGG",
    "HHH",
    "III",
    "JJJ",
    "Ａ",
    "\U0001d400",
]
SYMBOLS = [*STORED_TICKERS, "AAA", "AAA", "éé", "NEW", None]
SECTORS = ["Metals", "Metals", "metals", "", None]
STORED_PRICES = [200, 200.01, 199.99, 200.005, 160, 250, 400, 0, -5, 0.0125, 98765.4321]
FEED_PRICES = [100.0, 100.0, 100.00005, 99.5, 120.0, 150.0, 50.0, 0.0, -5.0, NAN, None]
VOLUMES = [0, 100, 100, 100, 200, 300, 400, 900, -50, 2**40, None]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    days = [ago(n) for n in range(-12, 560) if n % 37]

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-count, 3 * count), count)

    def sample_timestamp(within_days: int) -> datetime:
        # The third timestamp falls in the DST gap of the test session's time zone.
        base_ts = choice(
            [
                make_timestamp(ago(rng.randint(-2, within_days)), choice([0, 16, 17])),
                make_timestamp(ago(90), 16),
                make_timestamp(ago(114), 2, 30),
            ]
        )
        return base_ts + timedelta(microseconds=choice([0, 0, -1, 1]))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[:1] * 50 + rows[:20], len(rows) + 70)

    def with_nulls(row: dict, *columns: str) -> dict:
        return row | {name: None for name in columns if rng.random() < 0.1}

    def make_stored_bars(stock_id: int) -> list[dict]:
        density = choice([0, 0.01, 0.3, 0.9, 1, 1])
        pool_size = choice([1, 4, 7, len(STORED_PRICES)])
        rows = []
        for day in (
            day for day in days[choice([0, 0, 0, 60, 420]) :] if rng.random() < density
        ):
            prices = {name: choice(STORED_PRICES[:pool_size]) for name in PRICE_COLUMNS}
            row = (
                make_bar(
                    day,
                    stock_id=stock_id,
                    volume=choice(VOLUMES[:pool_size]),
                    created_at=sample_timestamp(60),
                )
                | prices
            )
            rows.append(
                with_nulls(row, "open", "high", "low", "vwap", "volume", "created_at")
            )
        return rows

    def make_feed_fields() -> dict:
        day = ago(rng.randint(-3, choice([9, 9, 95, 4000])))
        bar_ts = make_timestamp(day, 18, 30) - timedelta(seconds=choice([0, 0, 0, 1]))
        prices = {
            name: choice(FEED_PRICES[: choice([4, 11])])
            for name in (*PRICE_COLUMNS, "prev_close")
        }
        row = {
            "symbol": choice(SYMBOLS),
            "series": choice(["EQ"] * 9 + ["eq"]),
            "bar_ts": bar_ts,
            "volume": choice(VOLUMES),
        }
        return with_nulls(row | prices, "series", "bar_ts")

    def make_csv_content() -> str | None:
        def format_field(value: object) -> str:
            if isinstance(value, datetime):
                return f"{value.isoformat()}.000Z"
            return "" if value is None else str(value).replace("nan", "NaN")

        columns = rng.sample(list(COLUMN_HEADERS), choice([9, 10, 10, 10]))
        records = [
            ",".join(format_field(row[name]) for name in columns)
            for row in (make_feed_fields() for _ in range(30))
        ]
        lines = [
            ",".join(COLUMN_HEADERS[name] for name in columns),
            *records,
            "",
            records[0] + ",",
            records[1],
        ]
        return choice(
            [
                None,
                *[choice(["\n", "\r\n"]).join(lines)[: choice([None, None, 500])]] * 9,
            ]
        )

    def make_error_record(error_id: int) -> dict:
        row = make_feed_fields()
        day = ago(rng.randint(-3, 30))
        prices = (
            row[name] if row[name] is not NAN else None
            for name in map(str.lower, PAYLOAD_SCHEMA.names[2:])
        )
        payload = json.dumps(
            dict(
                zip(
                    PAYLOAD_SCHEMA.names,
                    [row["symbol"], day.isoformat(), *prices],
                    strict=True,
                )
            )
        )
        log_fields = {
            "run_id": rng.randint(-9, 90),
            "trade_date": day,
            "logged_at": sample_timestamp(200),
        }
        nullable_fields = {
            "ticker": row["symbol"],
            "raw_data": payload[: choice([None] * 9 + [90])],
            **log_fields,
        }
        return with_nulls(
            {
                "error_id": error_id,
                "error_type": choice([*ERROR_TYPES, None]),
                **nullable_fields,
            },
            *nullable_fields,
        )

    def make_completion_fields() -> dict:
        outcome = {
            "duration_seconds": choice([0.5, 1.0, 7.25, NAN]),
            "status": choice(
                ["RUNNING", "RUNNING", "running", "SUCCESS", "PARTIAL", "FAILED"]
            ),
            "error_message": choice(["lost\nconnection", ""]),
        }
        return with_nulls(
            {name: rng.randint(0, 3) for name in RUN_COMPLETION_COLUMNS} | outcome,
            *RUN_COMPLETION_COLUMNS,
        )

    def make_run_report(report_id: int, run: dict) -> dict:
        delay = timedelta(
            minutes=choice([-1, 0, 30, 60, 9999]), microseconds=choice([0, 0, 1])
        )
        run_id = choice([run["run_id"]] * 4 + [None, 9999])
        return {
            "report_id": report_id,
            "run_id": run_id,
            "reported_at": run["run_timestamp"] + delay,
            **make_completion_fields(),
        }

    def make_lookup_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": sample_timestamp(60),
            "kind": choice(["quote", "history", "technicals", "QUOTE", None]),
            "ticker": choice(SYMBOLS),
            "from_date": choice([None, ago(5000), ago(40), ago(-5)]),
            "to_date": choice([None, TODAY, ago(40), ago(-500)]),
            "lookback_days": choice([None, 0, -3, 30, 2**31 - 1]),
        }

    stock_ids = sample_ids(len(STORED_TICKERS))
    runs = [
        {"run_id": n, "run_timestamp": sample_timestamp(30), **make_completion_fields()}
        for n in sample_ids(80)
    ]
    return write_tables(
        folder,
        dim_stock=[
            make_stock(
                n,
                ticker,
                sector=choice(SECTORS),
                is_active=choice([True, True, True, False, None]),
            )
            for n, ticker in zip(stock_ids, STORED_TICKERS, strict=True)
        ]
        + [make_stock(max(stock_ids) + 1, "NEVER-TRADED")],
        dim_date=[
            with_nulls(
                make_calendar_day(day), "year", "quarter", "month", "week_number"
            )
            for day in days
        ],
        fact_prices=[
            row for stock_id in stock_ids for row in make_stored_bars(stock_id)
        ],
        price_feed=with_duplicates(
            [
                {"feed_id": n, "landed_at": sample_timestamp(9), **make_feed_fields()}
                for n in sample_ids(4000)
            ]
        ),
        feed_files=[
            {
                "file_id": n,
                "file_name": "f",
                "landed_at": sample_timestamp(9),
                "content": make_csv_content(),
            }
            for n in sample_ids(40)
        ],
        watchlist=[
            with_nulls(
                make_watchlist_entry(n, choice(SYMBOLS), sector=choice(SECTORS)),
                "exchange",
            )
            for n in sample_ids(40)
        ],
        error_log=[make_error_record(n) for n in sample_ids(600)],
        ingest_runs=runs,
        run_reports=with_duplicates(
            [make_run_report(n, choice(runs)) for n in sample_ids(150)]
        ),
        lookup_requests=[make_lookup_request(n) for n in sample_ids(400)],
    )
