"""Block compression of token ids with an adaptive context-mixing model and a range coder.

The probability of the next id is a weighted sum of four predictors:

- order 0: the frequency of each id in the block so far;
- order 1: the id that most recently followed the previous id;
- order 2: the id that most recently followed the previous two ids;
- escape: a uniform distribution over the vocabulary, for ids not yet seen in the block.

Every few ids, each weight moves towards its predictor's share of the last id's probability. The model is reset for
each block, so blocks can be decoded independently. Coding is vectorised with NumPy, using one lane per block.

A block consists of a little-endian header (``CMR1``, vocabulary size, number of ids, CRC-32 of the ids as 32-bit
integers), the payload as big-endian 32-bit words, and a CRC-32 of the header and payload.
"""

import struct
import zlib
from collections.abc import Sequence
from itertools import batched

import numpy as np

from closebell.llm import arrays

BLOCK_IDS = 4096
NUM_LANES = 2000
MAX_VOCABULARY_SIZE = 1 << 20

_MAGIC = b"CMR1"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Probabilities are fixed-point, scaled by 2^28. The range stays between 2^30 and 2^62, renormalised a word at a time.
_PRECISION = 28
_WORD_BITS = 32
_FULL_RANGE = 1 << 62
_MIN_RANGE = _FULL_RANGE >> _WORD_BITS

# Weights adapt at a rate of 1/16 per update. The floor keeps each weight at one unit or more per id of the largest
# vocabulary. The scale leaves headroom for the floor and for rounding, so the four weights never sum to more than one.
_IDS_PER_UPDATE = 9
_RATE_BITS = 4
_FREQUENCY_FLOOR = MAX_VOCABULARY_SIZE >> _RATE_BITS
_PROBABILITY_SCALE = np.float32(
    (1 << _PRECISION - _RATE_BITS) - 4 * _FREQUENCY_FLOOR - 16
)

# Order-0 counts are recomputed at these positions. An id first seen since the last recount has a count of one.
_RECOUNT_POSITIONS = (32 * _IDS_PER_UPDATE, 128 * _IDS_PER_UPDATE)
_ORDER_2_SLOTS = 512


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation or has an unrecognised format."""


def get_id_dtype(vocab_size: int) -> type:
    """Return the narrowest supported dtype for the ids of a vocabulary of the given size."""
    return np.uint16 if vocab_size <= 1 << 16 else np.int32


def encode_blocks(sequences: Sequence[np.ndarray], vocab_size: int) -> list[bytes]:
    """Encode each sequence as one block. A sequence holds at most ``BLOCK_IDS`` ids, all below ``vocab_size``."""
    if not 0 < vocab_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary has between 1 and {MAX_VOCABULARY_SIZE} ids")
    blocks = []
    for batch in batched(sequences, NUM_LANES):
        for ids, payload in zip(batch, _encode(batch, vocab_size), strict=True):
            body = (
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    vocab_size,
                    len(ids),
                    zlib.crc32(ids.astype("<u4")),
                )
                + payload
            )
            blocks.append(body + _checksum(body))
    return blocks


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block to little-endian 32-bit ids. All blocks must use the same vocabulary."""
    sequences = []
    for batch in batched(blocks, NUM_LANES):
        vocab_sizes, lengths, checksums, payloads = zip(
            *map(_parse_block, batch), strict=True
        )
        for ids, checksum in zip(
            _decode(payloads, lengths, vocab_sizes[0]), checksums, strict=True
        ):
            if zlib.crc32(ids) != checksum:
                raise CorruptBlockError(
                    "a block decodes to other ids than were written"
                )
            sequences.append(ids)
    return sequences


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _parse_block(block: bytes) -> tuple[int, int, int, bytes]:
    body, checksum = block[:-4], block[-4:]
    if (
        len(body) < _HEADER_BYTES
        or not body.startswith(_MAGIC)
        or checksum != _checksum(body)
    ):
        raise CorruptBlockError("a block is damaged")
    return *struct.unpack_from(_HEADER_FORMAT, body)[1:], body[_HEADER_BYTES:]


class _AdaptiveModel:
    """Adaptive model state for a batch of blocks.

    To keep its tables small, the model works on *symbols*: a block's ids renumbered from 1 in order of first
    occurrence. Symbol 0 pads both ends of the block, and the next unused symbol is the escape for any new id.
    Probability intervals are in symbol order, each covering the symbol's order-0 mass plus the weights of the
    predictors that predict it. The interval table packs a symbol's cumulative count (of all lower symbols) into the
    high 16 bits and its own count into the low 16. Predictions are stored as cumulative counts.
    """

    def __init__(self, num_lanes: int, num_steps: int, vocab_size: int):
        self.history = np.zeros((num_steps, num_lanes), np.int16)
        self.unused = np.ones(num_lanes, np.int32)
        self._vocabulary = vocab_size
        self._lanes = num_lanes
        self._step = 0
        self._lane_numbers = np.arange(num_lanes, dtype=np.int32)
        self._intervals = np.empty((num_steps + 2, num_lanes), np.int32)
        self._total = np.ones(num_lanes, np.int32)
        self._counted = 0
        self._counted_symbols = np.zeros(num_lanes, np.int16)
        self._history_starts = self._lane_numbers
        self._after_one = np.zeros((num_steps + 1) * num_lanes, np.int16)
        self._after_two = np.zeros(_ORDER_2_SLOTS * num_lanes, np.int16)
        self._last = np.zeros(num_lanes, np.int32)
        self._context_one = self._context_two = self.cells(self._last)
        self._guesses = np.zeros((2, num_lanes), np.int32)
        self._masses = np.empty((4, num_lanes), np.int32)
        self._weights = (
            np.repeat(
                np.array([[3], [1], [1], [11]], np.int32) << _PRECISION - 4,
                num_lanes,
                axis=1,
            )
            - 1024
        )
        self._per_new_id = self._weights[3] // vocab_size
        self._per_count = self._weights[0] // (self._total + _IDS_PER_UPDATE)
        self._intervals[0], self._ready_symbols = 1, 1
        self._prepare_new_symbols()

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the flat table index of each lane's row. Lanes are contiguous, so hot rows stay in the CPU cache."""
        return (rows * self._lanes + self._lane_numbers).astype(np.intp)

    def locate(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol whose interval contains each target, and the token id it encodes if it is new."""
        weights = self._weights[1:3]
        offsets = targets - self._per_count * self._guesses
        order_1_is_higher = self._guesses[1] - self._guesses[0] >> 31
        offsets[0] -= weights[1] & order_1_is_higher
        offsets[1] -= weights[0] & ~order_1_is_higher
        offsets = np.minimum(offsets, weights) & ~(offsets >> 31)
        residual = targets - offsets[0] - offsets[1]
        cum_count = np.minimum(
            (residual / self._per_count).astype(np.int32), self._total
        )
        if self._counted_symbols is None:
            self._sort_history()
        history_index = np.minimum(cum_count, self._counted)
        symbols = self._counted_symbols.take(self._history_starts + history_index) + (
            cum_count - history_index
        )
        return symbols, (
            (residual - self._per_count * self._total) / self._per_new_id
        ).astype(np.int32)

    def take(
        self, symbols: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model with the symbols."""
        indices = self.cells(symbols)
        weights = self._weights[1:3]
        masses = self._masses
        interval = self._intervals.take(indices)
        is_new = (symbols == self.unused).astype(np.int32)
        cum_count = interval >> 16
        np.multiply(self._per_count, (interval & 0xFFFF) - is_new, out=masses[0])
        distances = self._guesses - cum_count
        preceding_weights = weights & distances >> 31
        np.subtract(weights & distances - 1 >> 31, preceding_weights, out=masses[1:3])
        np.multiply(self._per_new_id, is_new, out=masses[3])
        starts = (
            self._per_count * cum_count
            + preceding_weights[0]
            + preceding_weights[1]
            + masses[3] * ids
        )
        sizes = masses[0] + masses[1] + masses[2] + masses[3]

        self._after_one[self._context_one] = self._after_two[self._context_two] = (
            cum_count.astype(np.int16)
        )
        self._context_one, self._context_two = indices, self.cells(
            self._last * 77 + symbols & _ORDER_2_SLOTS - 1
        )
        self._guesses[0], self._guesses[1] = self._after_one.take(
            indices
        ), self._after_two.take(self._context_two)
        self._last = self.history[self._step] = symbols
        self.unused += is_new
        self._total += is_new
        self._step += 1
        if self._step % _IDS_PER_UPDATE == 0:
            self._update(sizes)
        return starts, sizes

    def _update(self, sizes: np.ndarray) -> None:
        shares = self._masses.astype(np.float32) * (
            _PROBABILITY_SCALE / sizes.astype(np.float32)
        )
        self._weights += (
            shares.astype(np.int32) + _FREQUENCY_FLOOR - (self._weights >> _RATE_BITS)
        )
        if self._step in _RECOUNT_POSITIONS:
            self._recount()
        self._per_new_id = self._weights[3] // self._vocabulary
        self._per_count = self._weights[0] // (self._total + _IDS_PER_UPDATE)
        self._prepare_new_symbols()

    def _prepare_new_symbols(self) -> None:
        """Initialise the count to one for every new symbol that may appear before the next update."""
        num_symbols = min(
            int(self.unused.max()) + _IDS_PER_UPDATE, len(self._intervals)
        )
        for symbol in range(self._ready_symbols, num_symbols):
            previous = self._intervals[symbol - 1]
            self._intervals[symbol] = (previous >> 16) + (previous & 0xFFFF) << 16 | 1
        self._ready_symbols = num_symbols

    def _recount(self) -> None:
        """Recompute counts from the history. This shifts the intervals, so predictions referring to them are reset."""
        num_symbols = self._ready_symbols = int(self.unused.max())
        counts = np.array(
            [
                np.bincount(lane, minlength=num_symbols)
                for lane in self.history[: self._step].T
            ],
            np.int32,
        )
        counts[:, 0] += 1
        np.maximum(counts, 1, out=counts)
        self._intervals[:num_symbols] = (
            counts.cumsum(axis=1, dtype=np.int32) - counts << 16 | counts
        ).T
        self._after_one[: num_symbols * self._lanes] = self._after_two[:] = (
            self._guesses[:]
        ) = 0
        self._total[:] = self._counted = self._step + 1
        self._counted_symbols = None

    def _sort_history(self) -> None:
        """Build each lane's lookup from cumulative count to symbol: its sorted history, then its next unused symbol."""
        lookup = np.zeros((self._lanes, self._counted + 1), np.int32)
        lookup[:, 1:-1], lookup[:, -1] = self.history[: self._step].T, self.unused
        lookup.sort(axis=1)
        self._counted_symbols = lookup.astype(np.int16).ravel()
        self._history_starts = self._lane_numbers * lookup.shape[1]


def _ids_to_symbols(ids: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Renumber ids from 1 in order of first occurrence. ``scratch`` is a buffer with one slot per vocabulary id."""
    positions = np.arange(len(ids), dtype=np.int16)
    scratch[ids] = BLOCK_IDS
    np.minimum.at(scratch, ids, positions)
    first_positions = scratch.take(ids)
    return np.cumsum(first_positions == positions, dtype=np.int16).take(first_positions)


def _encode(sequences: Sequence[np.ndarray], vocab_size: int) -> list[bytes]:
    lengths = np.array([len(ids) for ids in sequences])
    num_lanes = len(sequences)
    num_steps = int(lengths.max())
    if num_steps > BLOCK_IDS:
        raise ValueError(f"a block holds at most {BLOCK_IDS} ids")
    # Pad the rows to avoid CPU cache conflicts between them.
    symbols = np.zeros((num_lanes, num_steps + 32), np.int16)
    ids = np.zeros(symbols.shape, get_id_dtype(vocab_size))
    scratch = np.empty(vocab_size, np.int16)
    for lane, sequence in enumerate(sequences):
        ids[lane, : len(sequence)] = sequence
        symbols[lane, : len(sequence)] = _ids_to_symbols(
            sequence.astype(np.uint32).astype(np.intp), scratch
        )

    # The payload is the sum of all interval starts, each scaled by its range. Accumulate a partial sum between
    # renormalisations, and defer carry propagation to a single big-integer addition at the end.
    model = _AdaptiveModel(num_lanes, num_steps, vocab_size)
    partial_sums = np.zeros(num_steps * num_lanes, np.int64)
    cursors = np.arange(num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _FULL_RANGE)
    payloads = [b""] * num_lanes
    end_steps = set(lengths.tolist())
    for step in range(num_steps):
        starts, sizes = model.take(symbols[:, step].astype(np.int32), ids[:, step])
        width >>= _PRECISION
        low += width * starts
        width *= sizes
        if step + 1 in end_steps:
            for lane in np.flatnonzero(lengths == step + 1):
                payloads[lane] = _propagate_carries(
                    np.append(partial_sums[lane : cursors[lane] : num_lanes], low[lane])
                )
        (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
        partial_sums[cursors[renorm_lanes]], low[renorm_lanes] = low[renorm_lanes], 0
        cursors[renorm_lanes] += num_lanes
        width[renorm_lanes] <<= _WORD_BITS
    return payloads


def _propagate_carries(partial_sums: np.ndarray) -> bytes:
    high, low = (
        int.from_bytes(words.astype(">u4").tobytes())
        for words in (partial_sums >> _WORD_BITS, partial_sums)
    )
    return ((high << _WORD_BITS) + low).to_bytes(4 * len(partial_sums) + 4)


def _decode(
    payloads: Sequence[bytes], lengths: Sequence[int], vocab_size: int
) -> list[np.ndarray]:
    num_lanes, num_steps = len(payloads), max(lengths)
    # A payload is the exact lower bound of its final interval. Past its end, a lane reads zeros and decodes symbol 0.
    words = np.frombuffer(
        b"".join(payload + bytes(12) for payload in payloads), ">u4"
    ).astype(np.uint32)
    offsets = arrays.lengths_to_offsets([len(payload) // 4 + 3 for payload in payloads])
    cursors = offsets[:-1] + 1
    max_cursors = offsets[1:] - 1
    value = words[cursors - 1].astype(np.int64) << _WORD_BITS | words[cursors]
    width = np.full(num_lanes, _FULL_RANGE)

    model = _AdaptiveModel(num_lanes, num_steps, vocab_size)
    symbol_to_id = np.zeros((num_steps + 1) * num_lanes, np.int32)
    for _ in range(num_steps):
        width >>= _PRECISION
        symbols, ids = model.locate((value // width).astype(np.int32))
        symbol_to_id[model.cells(model.unused)] = ids
        starts, sizes = model.take(symbols, ids)
        value -= width * starts
        width *= sizes
        (renorm_lanes,) = (width < _MIN_RANGE).nonzero()
        cursors[renorm_lanes] = next_cursors = np.minimum(
            cursors[renorm_lanes] + 1, max_cursors[renorm_lanes]
        )
        value[renorm_lanes] = value[renorm_lanes] << _WORD_BITS | words[next_cursors]
        width[renorm_lanes] <<= _WORD_BITS
    id_tables = symbol_to_id.reshape(-1, num_lanes)[: model.unused.max()].T.astype(
        "<u4", order="C"
    )
    return [
        id_tables[lane].take(model.history[:length, lane])
        for lane, length in enumerate(lengths)
    ]
