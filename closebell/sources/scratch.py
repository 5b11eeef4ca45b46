"""Scratch space in the shared checkpoint directory, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closebell.session import temporary_settings
from closebell.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebell-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory. Data written there is not cleaned up automatically."""
    return f"{get_checkpoint_dir(spark)}/closebell-{purpose}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    return filesystem.make_temporary_folder(
        spark, get_checkpoint_dir(spark), f"closebell-{purpose}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, computing them once and truncating their lineage."""
    return _write_and_read(
        rows, f"{make_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty scratch directory that is deleted when the context exits."""
    with filesystem.short_lived_folder(
        spark, get_checkpoint_dir(spark), f"closebell-{purpose}"
    ) as scratch_dir:
        yield scratch_dir


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` for large intermediate results that are deleted when the context exits."""
    with working_folder(spark, purpose) as scratch_dir:
        yield lambda rows: _write_and_read(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    # By default, Spark does not coalesce the small partitions of a cached plan.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
