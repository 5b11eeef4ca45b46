"""Write a corpus as compressed token ids in document order, and read it back.

The output directory contains two Parquet tables, which Spark writes and commits on the path's file system:

- ``frames``: one file per ``shard``, in order. A frame holds consecutive whole documents: their ``doc_ids`` and
  ``lengths``, the frame's token ``offset`` within its shard, its token count (``n_ids``), and the token ids as
  checksummed ``range_coder`` ``blocks``.
- ``shards``: the global token offset of each shard (``start``). It is written last and serves as a completion marker.
"""

import gc
import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length, spark_partition_id

from closebell.llm import arrays, range_coder
from closebell.llm.documents import assign_row_ids, text_job
from closebell.llm.word_tokenizer import WordTokenizer
from closebell.operators.joins import join_skewed

SHARD_BYTES = 256 << 20

_FRAME_SPARK_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_FRAME_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_SLICE_BYTES = 8 << 20
_IDS_PER_FRAME = 64 * range_coder.BLOCK_IDS

# Readers load a whole row group into memory, and by default Parquet checks row group size only every 100 rows.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory in ascending ``doc_id`` order.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. By default there is one shard per ``SHARD_BYTES`` of
    text, and at least one per core. The texts are shuffled once.

    Every row is written, including duplicates. Null ids sort last, and rows with the same id are ordered by text hash.
    Null or empty text produces only ``end_id``, and long text is not truncated. Other columns are ignored, and empty
    input produces a directory with no frames.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_broadcast.value)
        vocabulary_size = max(tokenizer.vocabulary_size, end_id + 1)
        for frames in _batch_frames(_build_frames(batches, tokenizer, end_id)):
            encoded_blocks = iter(
                range_coder.encode_blocks(
                    [ids for frame in frames for ids in frame["blocks"]],
                    vocabulary_size,
                )
            )
            for frame in frames:
                frame["blocks"] = list(islice(encoded_blocks, len(frame["blocks"])))
            yield pa.RecordBatch.from_pylist(frames, _FRAME_ARROW_SCHEMA)
        # Python workers are reused, so release the tokenizer's memory before later tasks run.
        del tokenizer
        gc.collect()
        pa.default_memory_pool().release_unused()

    texts = assign_row_ids(documents).drop("row")
    sort_columns = (asc_nulls_last("doc_id"), "text_key")
    if shards is None:
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        shards = max(
            math.ceil(text_bytes / SHARD_BYTES), spark.sparkContext.defaultParallelism
        )
    sorted_texts = texts.repartitionByRange(shards, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with text_job(spark):
        frames = sorted_texts.select(
            spark_partition_id().alias("shard"), "doc_id", "text"
        ).mapInArrow(encode_partition, _FRAME_SPARK_SCHEMA)
        frames.write.options(**_ROW_GROUP_OPTIONS).parquet(
            f"{path}/frames", compression="none"
        )

    # The unpartitioned window runs in a single task, but processes only one row per shard.
    shard_sizes = (
        _read_frames(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", start.alias("start")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset (``start``) and token ``ids``, including the end id.

    The ids are packed as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    shards = spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    frames = join_skewed(
        _read_frames(spark, path), shards, ["shard"], spread_by="offset"
    )
    frames_with_start = frames.select(
        (col("start") + col("offset")).alias("start"), "doc_ids", "lengths", "blocks"
    )
    return frames_with_start.mapInArrow(
        _decode_frames, "doc_id long, start long, ids binary"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SPARK_SCHEMA).parquet(f"{path}/frames")


def _build_frames(
    batches: Iterable[pa.RecordBatch], tokenizer: WordTokenizer, end_id: int
) -> Iterator[dict]:
    """Tokenize a shard and yield its frames, with blocks of uncompressed token ids."""
    token_offset = 0
    id_dtype = range_coder.get_id_dtype(max(tokenizer.vocabulary_size, end_id + 1))
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        encoded = tokenizer.encode(batch["text"])
        lengths = np.diff(encoded.offsets.to_numpy()).astype(np.int64) + 1
        for rows in arrays.slices_by_size(lengths, _IDS_PER_FRAME):
            ids, offsets = arrays.flatten_lists(encoded[rows])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield {
                "shard": batch["shard"][0].as_py(),
                "offset": token_offset,
                "n_ids": len(ids),
                "doc_ids": batch["doc_id"][rows].to_pylist(),
                "lengths": lengths[rows],
                "blocks": np.split(
                    ids, range(range_coder.BLOCK_IDS, len(ids), range_coder.BLOCK_IDS)
                ),
            }
            token_offset += len(ids)


def _batch_frames(frames: Iterable[dict]) -> Iterator[list[dict]]:
    """Group frames into batches of about ``range_coder.NUM_LANES`` blocks, the number the coder processes at once."""
    batch, num_blocks = [], 0
    for frame in frames:
        if batch and num_blocks + len(frame["blocks"]) > range_coder.NUM_LANES:
            yield batch
            batch, num_blocks = [], 0
        batch.append(frame)
        num_blocks += len(frame["blocks"])
    if batch:
        yield batch


def _decode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoded_frames = (
        frame.as_py() for batch in batches for frame in batch.to_struct_array()
    )
    for frames in _batch_frames(encoded_frames):
        decoded_blocks = iter(
            range_coder.decode_blocks(
                [block for frame in frames for block in frame["blocks"]]
            )
        )
        for frame in frames:
            ids = np.concatenate(list(islice(decoded_blocks, len(frame["blocks"]))))
            offsets = arrays.lengths_to_offsets(frame["lengths"])
            if offsets[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "a frame's blocks do not hold its documents"
                )
            doc_ids = pa.array(frame["doc_ids"], pa.int64())
            starts = frame["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "ids": arrays.pack_records(ids, offsets),
                }
            )
