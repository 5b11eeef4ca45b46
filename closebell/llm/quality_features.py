"""Feature extraction: documents as sparse vectors of hashed words, text statistics and metadata."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from closebell.llm import arrays

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10

# Byte classes whose frequencies are measured: lowercase, uppercase, digits, spaces and tabs, line breaks, prose
# punctuation, and non-ASCII bytes. All other bytes fall into class 0 (symbols).
_BYTE_CLASSES = (
    *map(
        str.encode,
        (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " \t",
            "\r\n",
            ".,;:?'\"",
        ),
    ),
    bytes(range(128, 256)),
)
_BYTE_CLASS_TABLE = bytes(
    next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1

# Each statistic is in [0, 1] and is encoded both as a continuous feature and as a one-hot bin.
_NUM_STATISTICS = _NUM_BYTE_CLASSES + 7
_NUM_BINS = 10
_STATISTIC_SCALE, _STEP_SCALE = 2.0, 0.3

_STATISTICS_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS * (_NUM_BINS + 2)


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Consecutive ``offsets`` delimit each row's ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = arrays.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one scalar or vector per stored entry."""
        return np.add.reduceat(terms, self.offsets[:-1])


def describe(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Extract features from full texts. ``metadata`` has one row of buckets below ``METADATA_BUCKETS`` per text.

    Word features are L2-normalised per text, so long texts carry no more weight than short ones.
    """
    words, word_offsets = arrays.split_words(texts, arrays.WHITESPACE, lower=True)
    encoded = words.dictionary_encode()
    n_words = np.diff(word_offsets)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    word_buckets = hashes[encoded.indices.to_numpy()] % WORD_BUCKETS
    entry_keys, counts = np.unique(
        arrays.parent_indices(n_words) * WORD_BUCKETS + word_buckets, return_counts=True
    )
    word_rows = entry_keys // WORD_BUCKETS

    statistics = _compute_text_statistics(texts, n_words, word_rows, counts)
    stat_features = (
        _STATISTICS_OFFSET
        + np.arange(_NUM_STATISTICS) * (_NUM_BINS + 2)
        + np.zeros(statistics.shape, np.int64)
    )
    bin_features = stat_features + 1 + (statistics * _NUM_BINS).astype(np.int64)
    features = np.hstack((stat_features, bin_features, WORD_BUCKETS + metadata))
    values = np.full(features.shape, _STEP_SCALE)
    values[:, :_NUM_STATISTICS] = _STATISTIC_SCALE * (statistics - 0.5)

    row_indices = np.append(word_rows, np.arange(features.size) // features.shape[1])
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        arrays.lengths_to_offsets(np.bincount(row_indices)),
        np.append(entry_keys % WORD_BUCKETS, features)[order].astype(np.int32),
        np.append(np.sqrt(counts / n_words[word_rows]), values)[order].astype(
            np.float32
        ),
    )


def _compute_text_statistics(
    texts: pa.Array, n_words: np.ndarray, word_rows: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics. Square roots spread out small ratios, where most of the variation lies."""
    data, offsets = arrays.flatten_bytes(texts)
    n_texts = len(texts)
    n_bytes = np.diff(offsets)
    safe_n_words = np.maximum(n_words, 1)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    class_counts = np.array(
        [
            np.bincount(part, minlength=_NUM_BYTE_CLASSES)
            for part in np.split(byte_classes, offsets[1:-1])
        ]
    )

    lines, line_offsets = arrays.split_words(texts, b"\r\n", lower=False)
    n_lines = np.diff(line_offsets)
    line_ids = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct_lines = np.unique(line_ids * n_texts + arrays.parent_indices(n_lines))
    max_word_counts = np.ones(n_texts, np.int64)
    np.maximum.at(max_word_counts, word_rows, word_counts)

    statistics = np.column_stack(
        (
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            np.log1p(n_words) / 12,
            np.log1p(n_bytes / safe_n_words) / 4,
            np.log1p(n_words / np.maximum(n_lines, 1)) / 8,
            (n_words - np.bincount(word_rows, minlength=n_texts)) / safe_n_words,
            np.bincount(word_rows, word_counts * (word_counts > 1), n_texts)
            / safe_n_words,
            np.sqrt((max_word_counts - 1) / safe_n_words),
            (n_lines - np.bincount(distinct_lines % n_texts, minlength=n_texts))
            / np.maximum(n_lines, 1),
        )
    )
    return np.minimum(statistics, 1)
