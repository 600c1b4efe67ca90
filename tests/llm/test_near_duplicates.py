from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from showledger.llm.bottom_k import (
    SimilarityConfig,
    fold_parity_bitmap,
    build_parity_bitmap,
)
from showledger.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.corpora import (
    Row,
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_text,
    ngrams,
    spaced_words,
)
from tests.support import sorted_rows

HASH_SETS = st.sets(st.integers(-(2**63), 2**63 - 1), max_size=200)


def brute_force_near_duplicates(
    rows: list[Row], config: SimilarityConfig
) -> list[tuple]:
    doc_words = [spaced_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(ngrams(w, min(len(w), config.shingle_words))) if w else set()
        for w in doc_words
    ]
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= config.min_percent * (
            len(a) + len(b) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    results = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            k for (k, _), g in zip(rows, groups) if g == group and k is not None
        ]
        results.append(
            (
                doc_id,
                len(shingles),
                min(member_ids, default=None),
                doc_id == min(member_ids, default=None),
            )
        )
    return sorted_rows(results)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Drop or replace random words, using few candidate positions so that copies share some edits."""
    words = text.split()
    for pos in rng.sample(range(0, len(words), 8), n_edits):
        words[pos] = rng.choice(["", "other"])
    return " ".join(words)


def test_groups_near_similarity_threshold_match_brute_force(spark, large_tables):
    rng = random.Random(0)
    config = SimilarityConfig(shingle_words=3, min_percent=85)
    texts = [
        apply_random_edits(generate_text(0, 110), rng.randrange(9), rng)
        for _ in range(250)
    ]
    texts += [f"{generate_text(1, 60)} {generate_text(100 + n, n)}" for n in range(60)]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (400, "WORD"),
        (401, "word word"),
        (402, "Word\nword "),
    ]
    result = find_near_duplicate_groups(
        create_documents_df(spark, rows), config, tile_size=16
    )
    assert sorted_rows(result) == brute_force_near_duplicates(rows, config)


def test_transitive_chains_threshold_ties_and_connected_dense_clusters(spark):
    words = generate_text(0, 900, vocabulary=10**9).split()
    config = SimilarityConfig()
    texts = [" ".join(words[start : start + 300]) for start in range(0, 600, 25)]
    tie_words = generate_text(1, 104, vocabulary=10**9).split()
    texts += [" ".join(tie_words), " ".join(tie_words[:84]), " ".join(tie_words[21:])]
    base_words = generate_text(2, 200).split()
    texts += [" ".join([*base_words[:190], f"end{n}"]) for n in range(50)]
    texts += [" ".join([f"start{n}", *base_words[20:]]) for n in range(50)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows, config)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@given(HASH_SETS, HASH_SETS, HASH_SETS)
def test_parity_bitmaps_never_overestimate_symmetric_difference(shared, left, right):
    a, b = (
        fold_parity_bitmap(build_parity_bitmap(np.array(list(shared | s), np.int64)), 8)
        for s in (left, right)
    )
    assert np.bitwise_count(a ^ b).sum() <= len((shared | left) ^ (shared | right))
