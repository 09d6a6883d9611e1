"""Language-agnostic text statistics for distinguishing prose from spam, menus and repetition."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from termflock.llm.kernels.arrays import (
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    slice_by_bytes,
    unpack,
)
from termflock.llm.kernels.memory import ScratchMemory
from termflock.llm.kernels.words import (
    LINE_END,
    WHITESPACE,
    TokenizedTexts,
    split_words,
)

BYTE_CLASSES = {
    "lower_case_share": ascii_lowercase.encode(),
    "upper_case_share": ascii_uppercase.encode(),
    "digit_share": digits.encode(),
    "white_space_share": WHITESPACE,
    "punctuation_share": b".,;:'\"()-",
    "emphasis_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "words_per_line",
    "distinct_line_share",
)


@ScratchMemory()
def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per full text. Null or empty texts get all zeros."""
    chunks = [_compute_statistics(texts[rows]) for rows in slice_by_bytes(texts)]
    return np.concatenate(chunks) if chunks else np.zeros((0, len(STATISTICS)))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, WHITESPACE)
    lines = split_words(texts, LINE_END)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.bounds) / n_words

    n_distinct_words, top_word_counts = _word_frequency_stats(words)
    stats = _byte_class_ratios(texts) | {
        "n_words": words.counts,
        "mean_word_length": average_over_words(words.lengths),
        "short_word_share": average_over_words(
            (words.lengths >= 2) & (words.lengths <= 3)
        ),
        "long_word_share": average_over_words(words.lengths > 20),
        "stutter_share": average_over_words(~run_start_mask(_text_word_keys(words))),
        "distinct_word_share": n_distinct_words / n_words,
        "top_word_share": np.maximum(top_word_counts - 1, 0) / n_words,
        "words_per_line": words.counts / n_lines,
        "distinct_line_share": _word_frequency_stats(lines)[0] / n_lines,
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack(texts)
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_indices += np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return dict(zip(BYTE_CLASSES, counts.T / np.maximum(np.diff(offsets), 1)))


def _text_word_keys(words: TokenizedTexts) -> np.ndarray:
    """Pack each word's text index and word ID into a single integer key."""
    return offsets_to_row_indices(words.bounds) << 32 | words.ids


def _word_frequency_stats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    keys, counts = np.unique(_text_word_keys(words), return_counts=True)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(max_counts)), max_counts
