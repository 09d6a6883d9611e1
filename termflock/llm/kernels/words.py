"""Tokenize a batch of texts without allocating a Python object per word."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termflock.llm.kernels.arrays import pack, unpack

# Separator sets. All separators are ASCII, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())
LINE_END = b"\n"


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in their original order.

    ``ids`` indexes ``vocabulary``, and ``bounds`` holds the per-text offsets into ``ids``.
    ``lengths`` are in bytes.
    """

    ids: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Split on runs of ``separators`` and newlines, lowercasing A-Z. Null texts have no words."""
    translation_table = bytes.maketrans(
        separators + ascii_uppercase.encode(),
        LINE_END * len(separators) + ascii_lowercase.encode(),
    )
    prefixed = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), LINE_END
    )
    data, text_offsets = unpack(prefixed)
    normalised = np.frombuffer(
        data.tobytes().translate(translation_table) + LINE_END, np.uint8
    )
    in_word = normalised != LINE_END[0]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    words_and_separators = pack(normalised, np.append(boundaries, len(normalised)))
    encoded = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), ends - starts, offsets, encoded.dictionary
    )


def window_counts(n_words: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of ``width`` words per text. A shorter non-empty text has one."""
    return np.maximum(n_words - width + 1, np.minimum(n_words, 1))
