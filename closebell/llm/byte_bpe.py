"""Byte-level byte-pair encoding (BPE) and decoding based on a table of merge ranks.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent pair whose concatenated bytes have the lowest
rank is merged first (leftmost on ties), until no mergeable pair remains. A segment tree over the byte positions stores
each pair's rank in the high bits and its position in the low bits, so the root identifies the next merge. A merge updates
three leaves and their ancestors, so a piece of n bytes takes O(n log n) rather than the O(n^2) of repeated linear scans.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from closebell.llm import arrays
from closebell.llm.documents import assign_row_ids
from closebell.llm.piece_cache import PieceCache
from closebell.llm.piece_splitter import PieceSplitter, find_unicode_class_mismatches

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for a pair that is not in the vocabulary, and for a position where no token starts.
_NO_RANK = 1 << 30
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_SLICE_BYTES = 4 << 20
_LEAVES_PER_BATCH = 1 << 16
_MAX_VECTORIZED_TREE_HEIGHT = 10


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` ordered by rank, and the rank of every token pair that merges into another token."""

    pattern: str
    disputed: dict[str, str]
    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Build a vocabulary from ranks, which must be consecutive from zero and cover all 256 single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError("ranks must count up from zero and include all 256 bytes")
        merges = sorted(
            (ranks[token[:i]] << _POSITION_BITS | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        pairs, pair_ranks = np.array(
            [*merges, (_NO_RANK << _POSITION_BITS | _NO_RANK, _NO_RANK)]
        ).T.copy()
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        return cls(
            pattern,
            find_unicode_class_mismatches(),
            tokens,
            byte_ranks,
            pairs,
            pair_ranks,
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_RANK`` if it cannot be merged."""
        pairs = left << _POSITION_BITS | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_RANK
        )

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """The merge ranks as a dict, for scalar lookups."""
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. A piece in the vocabulary maps to its token even if no merges produce it."""
        data, offsets = arrays.flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        piece_ranks = pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()
        token_ids = np.full(len(data), _NO_RANK)
        token_ids[starts[piece_ranks != _NO_RANK]] = piece_ranks[
            piece_ranks != _NO_RANK
        ]
        heights = np.frexp(lengths)[1] * (piece_ranks == _NO_RANK)
        for height in np.unique(heights[heights > 0]).tolist():
            bucket = np.flatnonzero(heights == height)
            merge = (
                _merge_vectorized
                if height <= _MAX_VECTORIZED_TREE_HEIGHT
                else _merge_sequential
            )
            for batch in np.array_split(
                bucket,
                min((len(bucket) << height) // _LEAVES_PER_BATCH + 1, len(bucket)),
            ):
                positions = arrays.concat_ranges(starts[batch], lengths[batch])
                leaves = arrays.concat_ranges(
                    np.arange(len(batch)) << height, lengths[batch]
                )
                tokens = np.full(len(batch) << height, _NO_RANK)
                tokens[leaves] = self.byte_ranks[data[positions]]
                token_ids[positions] = merge(
                    self, tokens, _build_trees(self, tokens, height)
                )[leaves]
        is_token = token_ids != _NO_RANK
        return arrays.to_list_array(
            token_ids[is_token].astype(np.int32),
            arrays.lengths_to_offsets(is_token)[offsets],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. An out-of-vocabulary id raises an error."""
        flat_ids, offsets = arrays.flatten_lists(ids)
        data, token_offsets = arrays.flatten_bytes(self.tokens.take(flat_ids))
        return arrays.pack_records(data, token_offsets[offsets])


class Encoder:
    """Encodes text columns within a single Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = PieceSplitter(vocabulary.pattern, vocabulary.disputed)
        self._cache = PieceCache(vocabulary.encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text. Invalid UTF-8 is read as the replacement character."""
        return self._cache.encode(*self._splitter.split(texts))


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and token ``ids``, without adding special tokens or shuffling.

    If ``decode`` is set, the same task also decodes the ids into a binary ``decoded`` column.

    Returns one row per input row, including rows with null or duplicate ids. Null or empty text yields no token ids,
    and long texts and words are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_vocab = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        encoder = Encoder(local_vocab)
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", local_vocab.decode(encoded["ids"]))
                if decode
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return (
        assign_row_ids(documents)
        .select("doc_id", "text")
        .mapInArrow(encode_batches, schema)
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes. A null list decodes to empty bytes."""
    broadcast_vocab = _broadcast_vocabulary(encoded.sparkSession, vocabulary)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slices_by_size(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(), _SLICE_BYTES
            ):
                decoded = Vocabulary(*broadcast_vocab.value).decode(batch["ids"][rows])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "decoded": decoded}
                )

    return encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )


def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the raw field values (a few megabytes) so workers can unpickle them without importing this package."""
    return spark.sparkContext.broadcast(
        [getattr(vocabulary, field.name) for field in fields(vocabulary)]
    )


def _build_trees(
    vocabulary: Vocabulary, tokens: np.ndarray, height: int
) -> list[np.ndarray]:
    """Build the levels, leaves first, of one segment tree per ``2 ** height`` positions. Each tree's last leaf is padding."""
    levels = [
        vocabulary.rank_of(tokens, np.roll(tokens, -1)) << _POSITION_BITS
        | np.arange(len(tokens))
    ]
    for _ in range(height):
        levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
    return levels


def _merge_vectorized(
    vocabulary: Vocabulary, tokens: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Apply BPE merges to many short pieces at once, one merge per active piece per iteration."""
    positions = np.arange(len(tokens))
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)
    active = positions[: len(levels[-1])]
    while len(active := active[levels[-1][active] >> _POSITION_BITS != _NO_RANK]):
        best_pair = levels[-1][active]
        left = best_pair & _POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = best_pair >> _POSITION_BITS, _NO_RANK
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        changed = np.append(prev_pos[left], left)
        levels[0][changed] = (
            vocabulary.rank_of(tokens[changed], tokens[next_pos[changed]])
            << _POSITION_BITS
            | changed
        )
        levels[0][right] = _NO_RANK << _POSITION_BITS
        nodes = np.append(changed, right)
        for children, parents in pairwise(levels):
            parents[nodes >> 1] = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
    return tokens


def _merge_sequential(
    vocabulary: Vocabulary, tokens: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Apply BPE merges one at a time, for long pieces that are too few to benefit from vectorization."""
    rank_by_pair, token_ids, levels = (
        vocabulary.rank_by_pair,
        tokens.tolist(),
        [level.tolist() for level in levels],
    )
    next_pos, prev_pos = (
        np.roll(np.arange(len(token_ids)), shift).tolist() for shift in (-1, 1)
    )
    level_pairs = list(pairwise(levels))
    for piece in range(len(levels[-1])):
        while (best_pair := levels[-1][piece]) >> _POSITION_BITS != _NO_RANK:
            left = best_pair & _POSITION_MASK
            right = next_pos[left]
            token_ids[left], token_ids[right] = best_pair >> _POSITION_BITS, _NO_RANK
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for node in prev_pos[left], right, left:
                rank = rank_by_pair.get(
                    token_ids[node] << _POSITION_BITS | token_ids[next_pos[node]],
                    _NO_RANK,
                )
                levels[0][node] = rank << _POSITION_BITS | node
                for children, parents in level_pairs:
                    min_value = min(children[node], children[node ^ 1])
                    node = node >> 1
                    if parents[node] == min_value:
                        break
                    parents[node] = min_value
    return np.array(token_ids)
