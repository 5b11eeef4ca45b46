"""Tests for stored tables, warehouse working copies, scratch storage and the JSON export."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, sha2, when

from closebell.schemas import LONG, STRING, make_schema
from closebell.sources import scratch
from closebell.sources.export import export_json
from closebell.sources.stored_table import StoredTable
from closebell.sources.warehouse import Tables, Warehouse
from tests.builders import TODAY, ago, make_bar, make_df, sorted_values, write_tables

SCHEMA = make_schema(id=LONG, note=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", SCHEMA)


def rows(table, *pairs):
    return make_df(
        table.spark, SCHEMA, [{"id": key, "note": note} for key, note in pairs]
    )


def by_id(stored):
    return stored.orderBy("id")


def test_create_does_not_overwrite_existing_table(table):
    table.create()
    assert (table.exists(), table.read().collect(), table.highest("id")) == (
        True,
        [],
        0,
    )
    table.append(rows(table, (1, "a")), "first")
    table.create()
    assert sorted_values(table.read()) == [(1, "a")]


def test_append_is_idempotent_per_label_even_after_compaction(table):
    table.append(rows(table, (1, "a")), "first")
    table.append(rows(table, (2, "b")), "second")
    assert table.compact(by_id) and not table.compact(by_id)
    assert sorted_values(table.append(rows(table, (9, "again")), "first")) == [(1, "a")]
    assert sorted_values(table.read()) == [(1, "a"), (2, "b")]
    assert [Path(commit_dir).name for commit_dir in table.superseded()] == [
        "00000001-add-first",
        "00000002-add-second",
    ]


def test_label_can_be_reused_after_truncate(table):
    table.append(rows(table, (1, "a")), "first")
    table.truncate()
    table.append(rows(table, (2, "b")), "first")
    assert sorted_values(table.read()) == [(2, "b")]
    assert table.read_since(1) is None and sorted_values(table.read_since(2)) == [
        (2, "b")
    ]


def test_compaction_merges_small_files_and_skips_large_files(spark, table):
    df = spark.range(0, 4000, numPartitions=2).withColumn(
        "note", sha2(col("id").cast("string"), 256)
    )
    table.append(df.filter("id <= 2000"), "large-and-small")
    table.append(rows(table, (5000, "a")), "small")
    largest_file = max(table.files(), key=table.files().get)
    assert table.compact(by_id, target_bytes=50_000) and not table.compact(
        by_id, target_bytes=50_000
    )
    assert len(table.files()) == 2 and largest_file in table.files()
    assert sorted_values(table.read(), "id") == [*range(2001), 5000]
    assert [Path(commit_dir).name for commit_dir in table.superseded()] == [
        "00000002-add-small"
    ]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    table.append(rows(table, (1, "a")), "first")
    failing_df = spark.range(4).withColumn(
        "note", when(col("id") == 3, raise_error("lost")).otherwise("x")
    )
    with pytest.raises(PySparkException):
        write(table, failing_df, "second")
    assert sorted_values(table.read()) == [(1, "a")]
    write(table, rows(table, (2, "b")), "second")
    assert (2, "b") in sorted_values(table.read())


def test_read_ignores_uncommitted_files(table):
    table.append(rows(table, (1, "a")), "first")
    writer_without_marker = rows(table, (2, "b")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/00000002-all-cut-off")
    assert sorted_values(table.read()) == [(1, "a")]


def test_reader_keeps_its_snapshot_when_table_is_overwritten_from_itself(table):
    table.replace(rows(table, (1, "a"), (2, "b")), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"), "second")
    assert (sorted_values(snapshot_df, "id"), sorted_values(table.read(), "id")) == (
        [1, 2],
        [2],
    )


def test_upsert_matches_null_keys(table):
    table.upsert(rows(table, (1, "a"), (None, "b")), ["id"], "first")
    table.upsert(rows(table, (None, "c"), (2, "d")), ["id"], "second")
    assert sorted_values(table.read()) == [(None, "c"), (1, "a"), (2, "d")]


@pytest.mark.parametrize("compacted", [False, True])
def test_amend_keeps_one_row_per_key(table, compacted):
    table.append(rows(table, (1, "open")), "first")
    table.append(rows(table, (2, "open")), "second")
    if compacted:
        table.compact(by_id)
    table.amend(rows(table, (1, "closed")), ["id"], "first")
    assert (sorted_values(table.read()), table.highest("id")) == (
        [(1, "closed"), (2, "open")],
        2,
    )


def test_generated_ids_are_unique_and_greater_than_existing_ids(spark, table):
    table.append(rows(table, (70, "a")), "first")
    table.append(rows(table), "nothing")
    appended_df = table.append(
        spark.range(50).withColumns({"id": table.unused_ids("id"), "note": lit("b")}),
        "more",
    )
    ids = sorted_values(appended_df, "id")
    assert len(set(ids)) == 50 and ids[0] > 70


def test_write_task_retries_do_not_lose_or_duplicate_rows_or_ids(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    notes_df = spark.range(100).select(col("id").cast("string").alias("note"))
    flaky_df = notes_df.mapInArrow(fail_on_first_attempt, notes_df.schema).withColumn(
        "id", table.unused_ids("id")
    )
    appended_df = table.append(flaky_df, "first")
    assert sorted_values(appended_df, "note") == sorted(map(str, range(100)))
    assert len(set(sorted_values(appended_df, "id"))) == 100


def test_rejects_path_traversal_in_label(table):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(table), "../elsewhere")


def test_working_copy_does_not_modify_source(spark, tmp_path):
    source_dir = write_tables(tmp_path / "origin", fact_prices=[make_bar(TODAY)])
    original_contents = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    Warehouse.copy_of(spark, source_dir, tmp_path / "copy").table(
        "fact_prices"
    ).truncate()
    reopened = Warehouse(spark, tmp_path / "copy")
    assert (reopened.facts().count(), reopened.stocks().count()) == (0, 3)
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_contents


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_stock"):
        Warehouse(spark, tmp_path).stocks()


def test_trailing_window_bounds_are_inclusive(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path, fact_prices=[make_bar(ago(days)) for days in (0, 1, 31, 32)]
        ),
    )
    assert sorted_values(tables.recent_bars(ago(1), 30), "trade_date") == [
        ago(31),
        ago(1),
    ]
    assert tables.bars_between(TODAY, ago(1)).collect() == []


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_json_export_serializes_top_level_and_nested_values_by_type(spark, tmp_path):
    df = spark.sql("""
        SELECT 'Café "A"' AS `a.name`, 1.10BD AS price, double('NaN') AS ratio, string(NULL) AS missing,
               9007199254740993 AS volume, TIMESTAMP '2026-06-30 16:00:00.5Z' AS instant,
               array(named_struct('day', DATE '2026-06-30', 'by', map('k', TIMESTAMP_NTZ '2026-06-30 16:00'))) AS nested
    """)
    export_json(df, str(tmp_path / "out"))
    lines = [
        line
        for path in (tmp_path / "out").glob("*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {
            "a.name": 'Café "A"',
            "price": 1.1,
            "ratio": None,
            "missing": None,
            "volume": 9007199254740993,
            "instant": "2026-06-30T16:00:00.500000+00:00",
            "nested": [{"day": "2026-06-30", "by": {"k": "2026-06-30T16:00:00"}}],
        }
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_json(df, str(tmp_path / "out"))
