"""Tests for column expressions, checked against exact arithmetic and Python's built-in formatting."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, unix_micros

from closebell.functions import dates, exact, text
from closebell.schemas import DOUBLE, PRICE, TIMESTAMP, make_schema
from tests.builders import make_df, values

PRICES = st.decimals("-99999999.9999", "99999999.9999", places=4)


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, make_schema(x=data_type), [{"x": value} for value in inputs])
    return values(df.select(expression.alias("y")), "y")


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(PRICES, PRICES), min_size=100, max_size=100))
def test_percent_change_rounds_the_exact_value(spark, pairs):
    edge_cases = [
        (Decimal(old), Decimal(new))
        for old, new in [(200, "200.01"), (200, "199.99"), (-200, "-200.01"), (0, 5)]
    ]
    pairs = [*pairs, *edge_cases]
    df = make_df(
        spark,
        make_schema(old=PRICE, new=PRICE),
        [{"old": old, "new": new} for old, new in pairs],
    )
    pct_change = exact.percent_change(exact.to_ticks("old"), exact.to_ticks("new"))
    expected = [
        (
            (
                round_half_away_from_zero(Fraction(new - old) * 100 / Fraction(old), 2)
                if old
                else None
            ),
            new,
        )
        for old, new in pairs
    ]
    assert (
        values(
            df.select(
                pct_change.alias("pct"),
                exact.from_ticks(exact.to_ticks("new")).alias("back"),
            )
        )
        == expected
    )


def test_round_with_tolerance_rounds_half_away_from_zero(spark):
    inputs = [1.005, -1.005, 2.675, 0.125, 1.0049999, -0.001, None]
    rounded = evaluate(spark, DOUBLE, inputs, exact.round_with_tolerance(col("x")))
    assert list(map(repr, rounded)) == [
        "1.01",
        "-1.01",
        "2.68",
        "0.13",
        "1.0",
        "0.0",
        "None",
    ]


def test_stored_price_rounds_decimal_representation(spark):
    stored_prices = evaluate(
        spark, DOUBLE, [1.00005, -1.00005, 1.00004, None], exact.to_stored_price("x")
    )
    assert stored_prices == [
        Decimal("1.0001"),
        Decimal("-1.0001"),
        Decimal("1.0000"),
        None,
    ]


@pytest.mark.parametrize(
    ("price", "ansi"), [(1e8, "true"), (99999999.99995, "false"), (math.inf, "true")]
)
def test_stored_price_raises_on_overflow(spark, price, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="overflows"):
        evaluate(session, DOUBLE, [price], exact.to_stored_price("x"))


def test_plain_decimals_never_use_scientific_notation(spark):
    numbers = [
        -5.0,
        90.25,
        0.0,
        1e7,
        -1.5e7,
        12345678.9,
        1e21,
        1e-4,
        -1.25e-7,
        100200300.0,
    ]
    expected = [
        f"{Decimal(repr(x)):f}" + ("" if "." in f"{Decimal(repr(x)):f}" else ".0")
        for x in numbers
    ]
    assert (
        evaluate(spark, DOUBLE, numbers, text.format_plain_decimal(col("x")))
        == expected
    )


# The first timestamp does not exist in the session time zone because it falls in the DST gap.
TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 30, 16, 0, 0, 120000),
    datetime(1969, 12, 31, 23, 59, 59, 1),
]


def test_formats_timestamps_as_iso_8601(spark):
    assert evaluate(
        spark, TIMESTAMP, TIMESTAMPS, text.format_iso_timestamp(col("x"))
    ) == [ts.isoformat() for ts in TIMESTAMPS]


def test_event_time_ignores_session_time_zone(spark):
    micros = evaluate(
        spark, TIMESTAMP, TIMESTAMPS, unix_micros(dates.to_event_time(col("x")))
    )
    assert micros == [
        round(ts.replace(tzinfo=UTC).timestamp() * 1e6) for ts in TIMESTAMPS
    ]


def test_trade_date_rolls_over_at_1830_utc(spark):
    timestamps = [
        datetime(2026, 6, 11, 18, 30),
        datetime(2026, 6, 11, 18, 29, 59),
        datetime(2026, 6, 7, 18, 30),
        None,
    ]
    expected = [date(2026, 6, 12), date(2026, 6, 11), date(2026, 6, 8), None]
    assert (
        evaluate(spark, TIMESTAMP, timestamps, dates.trade_date(col("x"))) == expected
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1700, 1, 1), datetime(2200, 1, 1)),
        min_size=100,
        max_size=100,
    )
)
def test_trade_date_uses_fixed_utc_plus_0530_offset(spark, timestamps):
    timestamps = [*timestamps, *TIMESTAMPS]
    expected = [(ts + timedelta(hours=5, minutes=30)).date() for ts in timestamps]
    assert (
        evaluate(spark, TIMESTAMP, timestamps, dates.trade_date(col("x"))) == expected
    )
