from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showledger.llm.batches import slices_by_size, rebatch_by_key
from showledger.llm.words import ALPHANUMERIC_RULE, WHITESPACE_RULE, Words
from tests.llm.corpora import alphanumeric_words, ngrams, spaced_words

FRAGMENTS = [
    "a",
    "B",
    "é",
    "東",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\x00",
    "_",
    "7",
    "x" * 8,
    "y" * 40,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)


@pytest.mark.parametrize(
    "rule, split",
    [(WHITESPACE_RULE, spaced_words), (ALPHANUMERIC_RULE, alphanumeric_words)],
)
@settings(deadline=None)
@given(texts=TEXTS, size=st.integers(1, 6))
def test_window_hashes_match_iff_words_match(rule, split, texts, size):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], rule)
    assert words.phrases(words.first[:-1], words.counts).to_pylist() == [
        " ".join(split(text)) for text in texts
    ]
    expected = [ngram for text in texts for ngram in ngrams(split(text), size)]
    hashes = words.window_hashes(size)[words.windows(size)[1]].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_slices_cover_all_items_and_split_after_oversized_item():
    slices = slices_by_size(np.array([3, 3, 50, 0, 3]), limit=10)
    assert [(part.start, part.stop) for part in slices] == [(0, 3), (3, 5)]


@given(st.lists(st.integers(0, 9), min_size=1).map(sorted), st.integers(1, 7))
def test_rebatching_never_splits_key_across_batches(keys, rows_per_batch):
    batches = pa.table({"key": keys}).to_batches(rows_per_batch)
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", slice_bytes=24)
    ]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
