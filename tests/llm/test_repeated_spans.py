from __future__ import annotations

from collections import Counter

import pytest

from showledger.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    Row,
    create_documents_df,
    edge_case_rows,
    generate_text,
    ngrams,
    spaced_words,
)
from tests.support import sorted_rows


def brute_force_repeated_spans(rows: list[Row], min_words: int) -> list[tuple]:
    counts = Counter(
        ngram for _, text in rows for ngram in ngrams(spaced_words(text), min_words)
    )
    results = []
    for doc_id, text in rows:
        words = spaced_words(text)
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, min_words))
            if counts[ngram] > 1
        ]
        removed_positions = {start + i for start in starts for i in range(min_words)}
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    return sorted_rows(results)


def run_span_removal(
    spark, rows: list[Row], min_words: int, passages_per_anchor: int
) -> list[tuple]:
    result = remove_repeated_spans(
        create_documents_df(spark, rows), min_words, passages_per_anchor
    ).collect()
    return sorted_rows(
        (
            doc_id,
            n_words,
            n_removed,
            [s + i for s, n in spans for i in range(n)],
            spaced_words(text),
        )
        for doc_id, n_words, n_removed, spans, text in result
    )


@pytest.mark.parametrize("size, vocabulary", [(1, 3000), (4, 9), (12, 2)])
def test_finds_all_random_repeats_with_small_vocabulary(spark, size, vocabulary):
    rows = [(n, generate_text(n, n, vocabulary)) for n in range(90)]
    assert run_span_removal(
        spark, rows, size, passages_per_anchor=16
    ) == brute_force_repeated_spans(rows, size)


def test_injected_repeats_frequent_passage_and_edge_cases_match_brute_force(
    spark, large_tables
):
    shared_passage = generate_text(0, 40)
    words = generate_text(1, 120).split()
    texts = [
        f"{generate_text(n, n % 50)} {shared_passage} {generate_text(-n - 500, n % 7)}"
        for n in range(10, 130)
    ]
    texts += [
        " ".join(part)
        for part in (words, words[:60], words[60:], words[40:75], words[80:114])
    ]
    texts += [
        "p " * 35,
        "q " * 36,
        "r s t " * 13,
        "u v " * 900,
        f"{generate_text(2, 35)} x {generate_text(2, 35)}",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert run_span_removal(
        spark, rows, 35, passages_per_anchor=8
    ) == brute_force_repeated_spans(rows, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " é\tb\n\nx y\nz  c\n"), (2, "d x y z\n"), (3, None)]
    result = remove_repeated_spans(create_documents_df(spark, rows), min_words=3)
    assert sorted_rows(result.select("doc_id", "text")) == [
        (1, " é\tb\n\nc\n"),
        (2, "d "),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
