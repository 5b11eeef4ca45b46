"""Replay a stored table through a streaming job to backfill the job's state and output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from closebell.functions.dates import timestamp_ntz_literal
from closebell.operators.joins import estimate_size_bytes
from closebell.session import temporary_settings
from closebell.sources import filesystem
from closebell.sources.scratch import new_scratch_path, make_scratch_folder
from closebell.streaming.job import StreamJob, read_landing_stream

NUM_REPLAY_BATCHES = 3

_INPUT_BYTES_PER_PARTITION = 4 * 2**20
_MIN_PARTITIONS = 4


class StreamReplay:
    """Replays ``rows`` unchanged as a file stream, in roughly equal batches ordered by the non-null column ``order``."""

    def __init__(
        self, rows: DataFrame, order: str, num_batches: int = NUM_REPLAY_BATCHES
    ):
        self._spark = spark = rows.sparkSession
        self._landing = make_scratch_folder(spark, "landing")
        self._waiting = f"{make_scratch_folder(spark, 'deliveries')}/waiting"
        batched_df = rows.withColumn(
            "delivery", _assign_batch_number(rows, order, num_batches)
        )
        # Allow one concurrent writer per batch so that tasks do not have to sort by the partition column.
        with temporary_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
        ):
            batched_df.write.partitionBy("delivery").parquet(self._waiting)
        staged_names = filesystem.list_names(spark, self._waiting)
        self._to_land = [
            name
            for n in range(num_batches)
            if (name := f"delivery={n}") in staged_names
        ]
        self.size_in_bytes = estimate_size_bytes(rows)
        self.stream = read_landing_stream(spark, self._landing, rows.schema)

    def land_next(self) -> bool:
        """Move the next staged batch into the landing directory. Return False if none remain."""
        if not self._to_land:
            return False
        partition_dir = self._to_land.pop(0)
        filesystem.move(
            self._spark,
            f"{self._waiting}/{partition_dir}",
            f"{self._landing}/{partition_dir}",
        )
        return True


def run_replayed(job: StreamJob, *replays: StreamReplay) -> None:
    """Run a job over all replay batches, stopping after each one and resuming from the checkpoint.

    Spark does not coalesce small state partitions, and each one writes files in every batch. Small inputs
    therefore use fewer partitions than the session's shuffle partition count.
    """
    spark = job.rows.sparkSession
    estimated_partitions = (
        sum(replay.size_in_bytes for replay in replays) // _INPUT_BYTES_PER_PARTITION
    )
    num_partitions = min(
        max(estimated_partitions, _MIN_PARTITIONS),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    while sum(replay.land_next() for replay in replays):
        job.start(checkpoint_dir, state_partitions=num_partitions).awaitTermination()


def _assign_batch_number(rows: DataFrame, order: str, num_batches: int) -> Column:
    percentiles = [(n + 1) / num_batches for n in range(num_batches)]
    upper_bounds = rows.agg(percentile_approx(order, percentiles, 100)).first()[0] or []
    split_points = (
        timestamp_ntz_literal(bound) if isinstance(bound, datetime) else lit(bound)
        for bound in upper_bounds[:-1]
    )
    return sum(
        ((col(order) > split_point).cast("int") for split_point in split_points), lit(0)
    )
