"""Tests for the four validation rules and the error records built from rejected rows."""

import json
from datetime import date

from closebell import schemas
from closebell.operators import quarantine
from closebell.operators.validation import validate, with_error_type
from closebell.sources.feed import to_raw_bars
from tests.builders import NAN, TODAY, delivery, feed, make_df, sorted_values, values

CASES = [
    ({}, None),
    ({"close": None}, "NULL_CLOSE"),
    ({"close": NAN}, "NULL_CLOSE"),
    ({"close": None, "high": 10.0, "low": 20.0}, "NULL_CLOSE"),
    ({"close": 0.0}, "INVALID_PRICE"),
    ({"close": -5.0, "high": 1.0}, "INVALID_PRICE"),
    ({"high": 85.0, "close": 200.0}, "OHLC_INVALID"),
    ({"close": 200.0, "prev_close": 100.0}, "PRICE_ANOMALY"),
    ({"close": 150.01, "prev_close": 100.0}, "PRICE_ANOMALY"),
    ({"close": 150.0, "prev_close": 100.0}, None),
    ({"close": 50.0, "prev_close": 100.0}, None),
    ({"prev_close": 0.0}, None),
    ({"prev_close": NAN, "low": NAN}, None),
    ({"high": None, "open": -1.0, "volume": None}, None),
    ({"close": 120.0}, None),
]


def raw(spark, row_overrides):
    return to_raw_bars(
        feed(
            spark,
            [delivery(i, **overrides) for i, overrides in enumerate(row_overrides)],
        )
    )


def test_error_type_is_first_failing_rule(spark):
    row_overrides, expected_error_types = zip(*CASES, strict=True)
    assert values(with_error_type(raw(spark, row_overrides)), "error_type") == list(
        expected_error_types
    )


def test_every_row_is_in_exactly_one_output(spark):
    valid_df, rejected_df = validate(raw(spark, [overrides for overrides, _ in CASES]))
    assert sorted_values(valid_df, "feed_id") == [
        i for i, (_, error_type) in enumerate(CASES) if error_type is None
    ]
    assert sorted_values(rejected_df, "feed_id") == [
        i for i, (_, error_type) in enumerate(CASES) if error_type
    ]


def test_empty_input_returns_two_empty_outputs(spark):
    assert [df.collect() for df in validate(raw(spark, []))] == [[], []]


def test_price_anomaly_check_is_skipped_without_prev_close_column(spark):
    valid_df, rejected_df = validate(
        raw(spark, [{"close": 999.0}, {"close": None}]).drop("prev_close")
    )
    assert values(valid_df, "close") == [999.0]
    assert values(quarantine.build_error_records(rejected_df, 1), "error_type") == [
        "NULL_CLOSE"
    ]


def test_error_records_include_detail_and_raw_payload(spark):
    row_overrides = [
        {"close": NAN},
        {"close": -5.0},
        {"high": 85.0, "low": 90.25},
        {"close": 200.0, "prev_close": 100.0},
    ]
    records = quarantine.build_error_records(
        validate(raw(spark, row_overrides)).rejects, 42
    ).collect()
    assert [record.error_detail for record in records] == [
        "Close price is null",
        "Close price is -5.0",
        "High (85.0) < Low (90.25)",
        "Close moved 100.0% from previous close",
    ]
    assert records[0][:3] == (42, "AAA", TODAY)
    assert json.loads(records[0].raw_data) == {
        "ticker": "AAA",
        "Date": "2026-06-30",
        "Open": 92.0,
        "High": 100.0,
        "Low": 90.0,
        "Close": None,
        "prev_close": 94.0,
        "vwap": 95.0,
        "Volume": 10_000,
    }


def test_payload_serialization_round_trips(spark):
    raw_df = raw(
        spark,
        [
            {"close": None, "volume": 2**63 - 1},
            {"symbol": 'Q"é', "bar_ts": None, "open": 1e-9},
        ],
    )
    errors_df = raw_df.select(
        raw_df.feed_id.alias("error_id"),
        quarantine.serialize_payload().alias("raw_data"),
    )
    assert values(quarantine.parse_quarantined_bars(errors_df)) == values(
        raw_df.drop("landed_at")
    )


def test_replay_skips_malformed_and_empty_payloads(spark):
    # Synthetic payloads; all but the first two are malformed or empty.
    payloads = [
        '{"Close": 2, "note": [1], "Date": "2026-01-05", "ticker": "AAA", "Volume": 7.0}',
        '{"ticker": "BBB", "close": 2}',
        '{"ticker": "CCC", "Close": 2',
        '{"ticker": "DDD", "Close": 2, "High": "high"}',
        "{'ticker': 'EEE'}",
        *("{}", "[]", "", None),
    ]
    errors_df = make_df(
        spark,
        schemas.ERROR_LOG,
        [{"error_id": i, "raw_data": payload} for i, payload in enumerate(payloads)],
    )
    assert values(
        quarantine.parse_quarantined_bars(errors_df),
        "ticker",
        "trade_date",
        "close",
        "volume",
    ) == [
        ("AAA", date(2026, 1, 5), 2.0, 7),
        ("BBB", None, None, None),
    ]
