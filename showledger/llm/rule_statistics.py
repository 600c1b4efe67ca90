"""Text statistics used by heuristic quality filters."""

from __future__ import annotations

import string
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from showledger.llm.arrays import get_string_buffers, mix64
from showledger.llm.words import WHITESPACE_RULE, Words

Statistics = Mapping[str, np.ndarray]

_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3
_WHITE_SPACE = b" \t\n\v\f\r"
# Byte values counted by each character statistic. Code points are counted by skipping UTF-8
# continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if b not in _WHITE_SPACE and not 0x80 <= b < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!?",
}
STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
)


def compute_text_statistics(texts: pa.Array) -> Statistics:
    """Compute all ``STATISTICS`` over each full text, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once in the text.
    """
    words, (data, offsets) = Words(texts, WHITESPACE_RULE), get_string_buffers(texts)
    buffers = [data[start:end] for start, end in pairwise(offsets.tolist())]
    histograms = np.array([np.bincount(buf, minlength=256) for buf in buffers]).reshape(
        -1, 256
    )
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "n_dup_lines": np.array(
            [_count_duplicate_lines(buf.tobytes()) for buf in buffers], np.int64
        ),
        "n_repeat_words": words.sum_per_text(_repeated_word_mask(words)),
        "n_short_words": words.sum_per_text(
            words.ends - words.starts <= _SHORT_WORD_BYTES
        ),
    }


def compute_features(statistics: Statistics) -> np.ndarray:
    """Return a matrix of length-normalized ratios with one row per text."""
    n_words, n_chars = (
        np.maximum(statistics[name], 1) for name in ("n_words", "word_chars")
    )
    per_word = ("word_chars", "n_repeat_words", "n_short_words")
    per_char = ("n_symbols", "n_upper", "n_punctuation", "n_exclamations")
    word_ratios = [statistics[name] / n_words for name in per_word]
    return np.column_stack(
        word_ratios + [statistics[name] / n_chars for name in per_char]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_word_mask(words: Words) -> np.ndarray:
    text_indices, starts = words.windows(_REPEAT_WINDOW)
    keys = words.window_hashes(_REPEAT_WINDOW)[starts] ^ mix64(text_indices).view(
        np.int64
    )
    repeated_starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
    mask = np.zeros(len(words), bool)
    for shift in range(_REPEAT_WINDOW):
        mask[repeated_starts + shift] = True
    return mask
