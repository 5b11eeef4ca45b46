"""Apply a ``tokenizers`` tokenizer to text columns, encoding each distinct word only once where possible."""

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from closebell.llm import arrays
from closebell.llm.piece_cache import PieceCache

_WORDS_PER_CALL = 256
_SPLIT_BATCH_BYTES = 1 << 18
_PROBE_TEXT = " It's one,  two.\n\nThree\t4, five.six ... (seven). "


class WordTokenizer:
    """Per-task tokenizer wrapper that returns the same ids as the library, without adding special tokens.

    A tokenizer that marks word ends, lowercases and drops whitespace encodes words independently of context, so
    each distinct word is encoded once and cached. If a probe shows different behavior, full texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._bare_model.pre_tokenizer = WhitespaceSplit()
        self._cache = PieceCache(self._encode_words)

        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.vocabulary_size = max(vocab.values()) + 1
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.by_words = bool(suffix) and self._encode_by_words(
            probe
        ) == self._encode_each(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Invalid UTF-8 bytes are decoded as the replacement character."""
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_each(texts)
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            _pre_tokenize(texts[batch_slice])
            for batch_slice in arrays.text_slices(texts, _SPLIT_BATCH_BYTES)
        )
        words, counts = zip(*batches, strict=True)
        return self._cache.encode(
            pa.concat_arrays(words), arrays.lengths_to_offsets(np.concatenate(counts))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating alphabetic ones into batches. Alphabetic ASCII words need only the bare model."""
        is_alpha = np.fromiter(map(str.isalpha, _decode_utf8(words)), bool, len(words))
        is_ascii = pc.string_is_ascii(words.view(pa.string())).to_numpy(
            zero_copy_only=False
        )
        word_types = is_alpha * (1 + is_ascii)
        chunks = [
            self._encode_each(words.filter(word_types == 0)),
            *self._encode_joined(self._tokenizer, words.filter(word_types == 1)),
            *self._encode_joined(
                self._bare_model,
                pc.ascii_lower(words.filter(word_types == 2).view(pa.string())),
            ),
        ]
        inverse_indices = np.empty(len(words), np.int64)
        inverse_indices[np.argsort(word_types, kind="stable")] = np.arange(len(words))
        return pa.concat_arrays(chunks).take(inverse_indices)

    def _encode_joined(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> Iterator[pa.ListArray]:
        """Encode each batch of words as a single string, then split the ids at end-of-word tokens."""
        for batch in batched(_decode_utf8(words), _WORDS_PER_CALL):
            ids = np.array(_encode_texts(tokenizer, [" ".join(batch)])[0], np.int32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(ends) == len(batch)
            yield (
                arrays.to_list_array(ids, np.append(0, ends))
                if is_aligned
                else self._encode_each(pa.array(batch))
            )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        batches = batched(_decode_utf8(texts), _WORDS_PER_CALL)
        token_ids = [
            ids
            for batch in batches
            for ids in _encode_texts(self._tokenizer, list(batch))
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words along with the word count per text.

    A trailing period or comma after a lowercase letter is split off, so the preceding word can reuse its cache entry.
    """
    words, word_offsets = arrays.split_words(texts, arrays.WHITESPACE, lower=False)
    data, offsets = arrays.flatten_bytes(words)
    last_bytes = data[offsets[1:] - 1]
    split_idx = np.flatnonzero((last_bytes == ord(".")) | (last_bytes == ord(",")))
    punct_pos = offsets[split_idx + 1] - 1
    split_idx = split_idx[
        (punct_pos > offsets[split_idx])
        & (data[punct_pos - 1] >= ord("a"))
        & (data[punct_pos - 1] <= ord("z"))
    ]
    pieces = arrays.pack_records(
        data, np.insert(offsets, split_idx + 1, offsets[split_idx + 1] - 1)
    )
    return pieces, np.diff(word_offsets + np.searchsorted(split_idx, word_offsets))


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
