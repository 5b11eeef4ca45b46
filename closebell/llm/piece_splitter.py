"""Pre-tokenization: split texts into the pieces that byte-pair encoding processes independently.

Which characters count as letters or numbers depends on the Unicode version, which may differ between the ``regex``
module and tiktoken. Models are served with tiktoken, so training token ids must follow tiktoken's version.
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from closebell.llm import arrays

_CHARACTER_CLASSES = r"\p{L}", r"\p{N}"
_SURROGATES = slice(0xD800, 0xE000)


def find_unicode_class_mismatches() -> dict[str, str]:
    """Map each character class on which ``regex`` and tiktoken disagree to a regex set of their symmetric difference."""
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    mismatches = {}
    for char_class in _CHARACTER_CLASSES:
        # With no merges, the token ids are just the bytes of the text that the pattern matches.
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=f"{char_class}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        members = bytes(encoding.encode_ordinary(all_chars)).decode(), "".join(
            regex.findall(f"{char_class}+", all_chars)
        )
        code_points = np.setxor1d(
            *(np.frombuffer(chars.encode("utf-32-le"), "<u4") for chars in members),
            assume_unique=True,
        )
        if len(code_points):
            spans = zip(*arrays.merge_spans(code_points, code_points + 1), strict=True)
            mismatches[char_class] = (
                "["
                + "".join(f"{chr(start)}-{chr(end - 1)}" for start, end in spans)
                + "]"
            )
    return mismatches


class PieceSplitter:
    """Splits texts into regex matches, inverting the class membership of the characters in ``mismatches``.

    The corrected classes are slow to match, so they are used only for texts that contain a mismatched character.
    """

    def __init__(self, pattern: str, mismatches: Mapping[str, str]):
        self._plain = regex.compile(pattern).findall
        for char_class, characters in mismatches.items():
            pattern = pattern.replace(char_class, f"[{char_class}~~{characters}]")
        self._corrected = regex.compile(pattern, regex.VERSION1).findall
        self._any_disputed = "|".join(mismatches.values())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts into a flat array of pieces, and return it with the offsets of each text's pieces."""
        texts = texts.cast(pa.binary())
        mismatch_mask = pc.match_substring_regex(
            texts.view(pa.string()), self._any_disputed
        )
        pieces_per_text = [
            pa.array(
                (self._corrected if has_mismatch else self._plain)(
                    text.decode(errors="replace")
                ),
                pa.binary(),
            )
            for text, has_mismatch in zip(
                texts.to_pylist(), mismatch_mask.to_pylist(), strict=True
            )
        ]
        return pa.concat_arrays(pieces_per_text), arrays.lengths_to_offsets(
            [len(pieces) for pieces in pieces_per_text]
        )
