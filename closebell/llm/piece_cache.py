"""A per-task cache that avoids re-encoding repeated pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebell.llm import arrays

CAPACITY_BYTES = 24 << 20


class PieceCache:
    """Caches token ids for up to ``capacity`` bytes of distinct pieces. Never evicts, as frequent pieces appear early."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.ListArray],
        capacity: int = CAPACITY_BYTES,
    ):
        self._encode, self._capacity = encode_fn, capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where a text is the slice of ``pieces`` between consecutive ``offsets``."""
        dict_encoded = pieces.dictionary_encode()
        # Look up the cached pieces in the batch's dictionary, which needs a much smaller hash table than the reverse.
        matches = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = dict_encoded.dictionary.take(misses)
        all_pieces = pa.concat_arrays([self._pieces, new_pieces])
        all_ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
        if all_pieces.nbytes <= self._capacity:
            self._pieces, self._ids = all_pieces, all_ids
        token_ids = all_ids.take(cache_indices).take(dict_encoded.indices)
        return arrays.to_list_array(
            token_ids.values, token_ids.offsets.to_numpy()[offsets]
        )
