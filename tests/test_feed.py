"""Tests for reading the typed price feed and parsing raw text feed files."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from closebell import schemas
from closebell.sources import feed_files
from closebell.sources.feed import (
    fetch_bars,
    create_tickers_df,
    to_raw_bars,
    read_feed,
    skipped_input,
    union_batches,
    get_watchlist_tickers,
)
from tests.builders import (
    NAN,
    TODAY,
    ago,
    make_arrow_table,
    make_timestamp,
    delivery,
    feed,
    make_df,
    sorted_values,
    values,
    watchlist,
    write,
)

HEADER = "SYMBOL,SERIES,DATE,OPEN,HIGH,LOW,CLOSE,VWAP,VOLUME"
VALID_LINE = "AAA,EQ,2026-03-02T18:30:00.000Z,1.5,2,1,1.75,1.6,300"


def parse_files(spark, *contents):
    files = [
        {
            "file_id": i,
            "file_name": "a.csv",
            "landed_at": make_timestamp(TODAY),
            "content": c,
        }
        for i, c in enumerate(contents)
    ]
    return feed_files.parse_lines(make_df(spark, schemas.FEED_FILES, files))


def test_raw_bars_keep_only_eq_series_and_convert_nan_to_null(spark):
    rows = [
        delivery(1, low=NAN),
        delivery(2, series="eq"),
        delivery(3, series="EQ "),
        delivery(4, series=None),
    ]
    assert values(to_raw_bars(feed(spark, rows)), "feed_id", "trade_date", "low") == [
        (1, TODAY, None)
    ]


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_fetch_filters_by_watchlist_and_date_range_and_keeps_duplicates(
    request, session
):
    spark = request.getfixturevalue(session)
    rows = [
        *[delivery(1, day=ago(7))] * 2,
        delivery(2, bar_ts=datetime(2026, 6, 30, 18, 29, 59)),
        delivery(3, bar_ts=datetime(2026, 6, 30, 18, 30)),
        delivery(4, day=ago(8)),
        delivery(5, "aaa"),
        delivery(6, None),
        delivery(7, bar_ts=None),
    ]
    tickers_df = get_watchlist_tickers(watchlist(spark, "AAA", "AAA", None))
    assert sorted_values(
        fetch_bars(feed(spark, rows), tickers_df, ago(7), TODAY), "feed_id"
    ) == [1, 1, 2]


def test_empty_fetch_preserves_schema(spark):
    feed_df = feed(spark, [delivery()])
    no_tickers_df = fetch_bars(feed_df, create_tickers_df(spark, []), ago(7), TODAY)
    no_days_df = fetch_bars(feed_df, create_tickers_df(spark, ["AAA"]), TODAY, ago(1))
    for empty_df in (no_tickers_df, no_days_df, union_batches(spark, [])):
        assert (empty_df.dtypes, empty_df.collect()) == (
            to_raw_bars(feed_df).dtypes,
            [],
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_scan_skips_corrupt_files(spark, tmp_path, file_format):
    feed_df = feed(spark, [delivery(1, volume=2**40), delivery(2, close=None, low=NAN)])
    feed_df.coalesce(1).write.save(str(tmp_path / "good"), file_format, header=True)
    # Synthetic, deliberately corrupt content.
    (tmp_path / f"broken.{file_format}").write_text("<html>\nnot, a; feed\n")
    scanned_df = read_feed(spark, str(tmp_path), file_format, skip_broken_files=True)
    assert sorted_values(to_raw_bars(scanned_df)) == sorted_values(to_raw_bars(feed_df))
    assert skipped_input(scanned_df) == ((0, 2) if file_format == "json" else (1, 0))


def test_counts_records_skipped_after_mid_file_corruption(spark, tmp_path):
    path = tmp_path / "cut.parquet"
    pq.write_table(
        make_arrow_table(schemas.PRICE_FEED, map(delivery, range(30))),
        path,
        row_group_size=10,
    )
    write(tmp_path / "whole.parquet", schemas.PRICE_FEED, [delivery(30)])
    # Simulate corruption by overwriting the first page header of the second row group.
    with path.open("r+b") as file:
        file.seek(pq.read_metadata(path).row_group(1).column(0).dictionary_page_offset)
        file.write(bytes(16))
    scanned_df = read_feed(spark, str(tmp_path), skip_broken_files=True)
    assert sorted_values(to_raw_bars(scanned_df), "feed_id") == [*range(10), 30]
    assert skipped_input(scanned_df) == (0, 20)


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    reordered_columns = [
        {"open": "close", "close": "open"}.get(name, name)
        for name in schemas.PRICE_FEED.names
    ]
    feed(spark, [delivery()]).select(*reordered_columns).write.csv(
        str(tmp_path / "feed"), header=True
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        to_raw_bars(read_feed(spark, str(tmp_path), "csv")).collect()


def test_fetch_keeps_null_feed_ids_for_short_and_long_date_ranges(spark):
    feed_df = feed(spark, [delivery(1), delivery(None, day=ago(1))])
    tickers_df = create_tickers_df(spark, ["AAA"])
    assert [
        sorted_values(fetch_bars(feed_df, tickers_df, ago(days), TODAY), "feed_id")
        for days in (7, 90)
    ] == [[None, 1]] * 2


def test_prunes_partitions_outside_date_range(spark, tmp_path):
    for n in range(4):
        write(
            tmp_path / f"trade_date={ago(n)}" / "1.parquet",
            schemas.PRICE_FEED,
            [delivery(n, day=ago(n))],
        )
    assert sorted_values(
        read_feed(spark, str(tmp_path), days=(ago(2), ago(1))), "feed_id"
    ) == [1, 2]
    assert read_feed(spark, str(tmp_path), days=(ago(9), ago(8))).isEmpty()


def test_reads_multiple_paths_in_one_scan(spark, tmp_path):
    paths = [
        write(tmp_path / f"{n}.parquet", schemas.PRICE_FEED, [delivery(n)])
        for n in (1, 2)
    ]
    assert sorted_values(read_feed(spark, paths), "feed_id") == [1, 2]


def test_columns_are_matched_by_header_name(spark):
    reordered_csv = "VOLUME,NOTE,PREV. CLOSE,CLOSE,LOW,HIGH,OPEN,VWAP,DATE,SERIES,SYMBOL\r\n7,x,3,NaN,,9,8,.5,,EQ, b\r\n"
    raw_df = to_raw_bars(
        feed_files.get_valid_records(
            parse_files(spark, f"{HEADER}\n{VALID_LINE}", reordered_csv)
        )
    )
    assert sorted_values(raw_df, *schemas.RAW_BAR_COLUMNS) == [
        (" b", None, 8.0, 9.0, None, None, 3.0, 0.5, 7),
        ("AAA", date(2026, 3, 3), 1.5, 2.0, 1.0, 1.75, None, 1.6, 300),
    ]


def test_skips_unreadable_files_and_reads_header_only_files(spark):
    # Synthetic files with a missing or invalid header.
    invalid_contents = [
        None,
        "",
        "<html>\nbusy",
        f"\n{HEADER}",
        HEADER.lower(),
        f"{HEADER[7:]}\n{VALID_LINE}",
    ]
    report_df = feed_files.build_file_report(
        parse_files(spark, *invalid_contents, HEADER, f"{HEADER}\n\n")
    ).orderBy("file_id")
    assert values(report_df, "status") == ["skipped"] * 6 + ["read"] * 2
    assert set(values(report_df.drop("file_id", "status"))) == {
        (0, 0, 0, None, None, None)
    }


def test_counts_malformed_lines_and_keeps_valid_lines(spark):
    # Each of these synthetic lines has a single defect.
    malformed_lines = [
        HEADER,
        VALID_LINE + ",",
        VALID_LINE[:30],
        " ",
        VALID_LINE.replace("03-02", "02-30"),
        VALID_LINE.replace("2026-03-02T18:30:00.000Z", "2026"),
        *(
            VALID_LINE.replace("1.75", price)
            for price in ("-", "1d", " 1", "Infinity", "nan")
        ),
        *(
            VALID_LINE.replace(",300", f",{volume}")
            for volume in ("3.0", "n/a", "9" * 20)
        ),
    ]
    content = "\n".join(
        [
            HEADER,
            VALID_LINE,
            *malformed_lines,
            "",
            VALID_LINE,
            VALID_LINE.replace("EQ", "BE"),
        ]
    )
    day = date(2026, 3, 3)
    assert values(feed_files.build_file_report(parse_files(spark, content))) == [
        (0, "read", 3, len(malformed_lines), 2, day, day, 600)
    ]
