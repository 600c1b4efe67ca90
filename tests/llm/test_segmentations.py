from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from showledger.llm.gumbel_search import GumbelSearch
from showledger.llm.lattice import Lattice
from showledger.llm.pieces import SentencePieceVocab
from showledger.llm.segmentations import decode_ids, sample_segmentations
from showledger.llm.vocabulary_files import SENTENCEPIECE, read_vocabulary
from tests.llm.corpora import create_documents_df, edge_case_rows
from tests.support import make_df, sorted_rows

ALPHA = 0.15


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, SENTENCEPIECE))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceVocab(read_vocabulary(None, SENTENCEPIECE))


def exact_segmentation_distribution(
    model, pieces, text: str
) -> dict[tuple[int, ...], float]:
    """Enumerate all segmentations of a short text and map each to its probability."""

    def segment(suffix: str) -> list[tuple[int, ...]]:
        splits = [
            (model.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        valid_splits = [
            (piece_id, tail) for piece_id, tail in splits if piece_id != model.unk_id()
        ]
        return (
            [
                (piece_id, *ids)
                for piece_id, tail in valid_splits
                for ids in segment(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * pieces.log_probs[list(ids)].sum())
        for ids in segment(model.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def make_gumbel_search(pieces, text: str, n_copies: int) -> GumbelSearch:
    return GumbelSearch(
        Lattice(pieces, pa.array([text] * n_copies), ALPHA), np.arange(n_copies)
    )


def test_exhaustive_sampling_returns_each_segmentation_once_with_its_probability(
    model, pieces
):
    expected = exact_segmentation_distribution(model, pieces, "the cat")
    search = make_gumbel_search(pieces, "the cat", 1)
    *draws, extra_draw = [search.draw() for _ in range(len(expected) + 1)]
    assert not len(extra_draw.texts)
    actual = {tuple(draw.ids[0].as_py()): math.exp(draw.log_probs[0]) for draw in draws}
    assert actual == pytest.approx(expected)
    assert all(search.log_inclusion(draw) == 0 for draw in draws)


def test_draw_distribution_matches_sampling_without_replacement(model, pieces):
    n_trials = 30_000
    probs = exact_segmentation_distribution(model, pieces, "in to")
    search = make_gumbel_search(pieces, "in to", n_trials)
    first, second = (map(tuple, search.draw().ids.to_pylist()) for _ in range(2))
    pair_counts = Counter(zip(first, second))
    assert set(pair_counts) <= set(permutations(probs, 2))
    for a, b in permutations(probs, 2):
        expected = n_trials * probs[a] * probs[b] / (1 - probs[a])
        # The square root of a count has a standard deviation of at most about 0.5, even for rare
        # pairs.
        assert abs(math.sqrt(pair_counts[a, b]) - math.sqrt(expected)) <= 2


def test_inclusion_probabilities_give_unbiased_estimates(model, pieces):
    n_trials = 30_000
    probs = exact_segmentation_distribution(model, pieces, "the cat")
    search = make_gumbel_search(pieces, "the cat", n_trials)
    draws = [search.draw() for _ in range(4)]
    weighted_sum = sum(
        np.exp(draw.log_probs - search.log_inclusion(draw))
        @ draw.ids.value_lengths().to_numpy()
        for draw in draws
    )
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert weighted_sum / n_trials == pytest.approx(mean_length, rel=0.015)


def test_characters_round_trip_alone_and_within_words(pieces):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = pa.array([f"{character} th{character}e" for character in characters])
    search = GumbelSearch(Lattice(pieces, texts, ALPHA), np.arange(len(texts)))
    assert pieces.decode(search.draw().ids).equals(texts)


def test_splits_very_long_words_at_character_boundaries(model, pieces):
    texts = pa.array(["ab" * 200_000, " " * 5000, "на" * 5000])
    ids = GumbelSearch(Lattice(pieces, texts, ALPHA), np.arange(3)).draw().ids
    assert pieces.decode(ids).equals(texts)
    assert not any(map(model.is_byte, ids.flatten().unique().to_pylist()))


def test_edge_case_rows_get_distinct_segmentations_that_round_trip(spark, model):
    docs = create_documents_df(spark, edge_case_rows())
    result = sample_segmentations(docs, samples=3)
    rows = result.collect()
    decoded = []
    for row in rows:
        id_sequences = {tuple(segmentation.ids) for segmentation in row.segmentations}
        (text,) = {model.decode(list(ids)) if ids else "" for ids in id_sequences}
        # The whitespace-only text has just two segmentations: its first two spaces split or merged.
        expected_count = 1 if not text else 2 if text.isspace() else 3
        assert (
            row.round_trips
            and len(id_sequences) == len(row.segmentations) == expected_count
        )
        assert all(
            -math.inf < s.log_prob <= 0 and s.log_inclusion <= 0
            for s in row.segmentations
        )
        decoded.append((row.doc_id, text))
    assert sorted_rows(decoded) == sorted_rows(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )

    last_samples = result.select(
        "doc_id", F.element_at("segmentations", -1)["ids"].alias("ids")
    )
    assert sorted_rows(decode_ids(last_samples)) == sorted_rows(decoded)
    assert sorted_rows(
        sample_segmentations(docs.coalesce(1), samples=3).collect()
    ) == sorted_rows(rows)
    assert sorted_rows(
        sample_segmentations(docs, samples=3, seed=1).collect()
    ) != sorted_rows(rows)


def test_handles_empty_input_and_edge_case_token_ids(spark):
    assert sample_segmentations(create_documents_df(spark, [])).isEmpty()
    rows = [(1, None), (2, []), (3, [1, 272, None, 2]), (4, [258])]
    decoded = decode_ids(make_df(spark, "doc_id long, ids array<int>", rows))
    assert sorted_rows(decoded) == [(1, None), (2, ""), (3, "the"), (4, "\ufffd")]
