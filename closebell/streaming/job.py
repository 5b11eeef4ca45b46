"""Shared streaming utilities for reading a landing directory and writing micro-batches exactly once."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from closebell.session import temporary_settings
from closebell.settings import MAX_PARTS
from closebell.sources import filesystem
from closebell.sources.scratch import cached
from closebell.sources.stored_table import StoredTable


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files recursively from ``landing_dir`` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(landing_dir)
    )


def compact_small_files(table: StoredTable, *sort_columns: str) -> None:
    """Compact small files once the table exceeds ``MAX_PARTS`` parts, sorting by ``sort_columns`` for data skipping."""
    if table.part_count() > MAX_PARTS:
        table.compact(lambda df: df.orderBy(*sort_columns))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and the function that writes each of its micro-batches (``store``).

    ``store`` receives a label that identifies the batch and stays the same when Spark replays it after a failure.
    Stored table appends are idempotent per label, which gives the job exactly-once semantics.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], object]
    output_mode: str = "append"
    stateful: bool = False

    def start(
        self,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query from ``checkpoint_dir``.

        With a ``trigger_interval`` such as '5 minutes' it keeps running; otherwise it processes available data and stops.
        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        # No job relies on the watermark to emit output, so state eviction can wait for the next batch with data.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if self.stateful and state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._handle(batch_df, batch_id, checkpoint_dir)
        )
        # A streaming query clones the session on start, so it keeps these settings after they are restored.
        with temporary_settings(self.rows.sparkSession, settings):
            return writer.trigger(**trigger).start(
                outputMode=self.output_mode, checkpointLocation=checkpoint_dir
            )

    def _handle(self, batch_df: DataFrame, batch_id: int, checkpoint_dir: str) -> None:
        # Batch ids restart with each new checkpoint, so the label also includes the checkpoint's query id.
        query_id = json.loads(
            filesystem.read_text(batch_df.sparkSession, f"{checkpoint_dir}/metadata")
        )["id"]
        label = f"stream-{query_id}-{batch_id}"
        if not self.stateful:
            self.store(batch_df, label)
            return
        # State is updated only when a batch is evaluated, so evaluate it once and in full, regardless of what is written.
        with cached(batch_df):
            if batch_df.count():
                self.store(batch_df, label)
