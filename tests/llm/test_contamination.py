from __future__ import annotations

import pytest

from showledger.llm.contamination import OverlapConfig, find_contamination
from tests.llm.corpora import (
    Row,
    alphanumeric_words,
    create_documents_df,
    edge_case_rows,
    generate_text,
    ngrams,
)
from tests.support import make_df, sorted_rows


def brute_force_contamination(
    rows: list[Row], items: list[Row], overlap: OverlapConfig
) -> list[tuple]:
    probes = [
        (item_id, probe)
        for item_id, text in items
        if (words := alphanumeric_words(text))
        for probe in ngrams(words, min(len(words), overlap.window))
    ]

    def is_match(window: tuple, probe: tuple) -> bool:
        if overlap.min_percent == 100:
            return window == probe
        size = min(len(probe), overlap.shingle_words)
        shingle_matches = [
            a == b for a, b in zip(ngrams(window, size), ngrams(probe, size))
        ]
        return 100 * sum(shingle_matches) >= overlap.min_percent * len(shingle_matches)

    results = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        windows = {
            size: ngrams(words, size) for size in {len(probe) for _, probe in probes}
        }
        hits = [
            (item_id, range(start, start + len(probe)))
            for item_id, probe in probes
            for start, window in enumerate(windows[len(probe)])
            if is_match(window, probe)
        ]
        item_ids = sorted({str(item_id) for item_id, _ in hits if item_id is not None})
        results.append(
            (doc_id, len(words), len({p for _, span in hits for p in span}), item_ids)
        )
    return sorted_rows(results)


def run_contamination_check(
    spark, rows: list[Row], items: list[Row], overlap: OverlapConfig
) -> list[tuple]:
    benchmark = make_df(
        spark, "item_id long, text string, probe int", [(*item, 0) for item in items]
    )
    result = find_contamination(create_documents_df(spark, rows), benchmark, overlap)
    return sorted_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"))


def test_matches_brute_force_for_injected_items_short_items_and_edge_cases(
    spark, large_tables
):
    item_words = generate_text(1, 30).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:12])),
        (9, "Two words"),
        (3, "WORD"),
        (3, "WORD"),
    ]
    items += [
        (4, "?!"),
        (5, None),
        (None, "one two three four"),
        (6, generate_text(900, 30_000)[-90:]),
    ]
    texts = [
        f"{generate_text(2, 20)} {'; '.join(item_words).upper()}",
        " ".join(item_words[5:14]),
        " ".join(item_words[5:15]),
        " ".join(item_words[15:25] + item_words[15:25]),
        " ".join(reversed(item_words)),
        "two",
        "words one two three",
        "two-words, one two three four",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert run_contamination_check(
        spark, rows, items, OverlapConfig()
    ) == brute_force_contamination(rows, items, OverlapConfig())


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(6, 3), OverlapConfig(8, 2, min_percent=70)], ids=str
)
def test_prefix_filter_has_no_false_negatives_when_all_shingles_are_frequent(
    spark, overlap
):
    rows = [(n, generate_text(n, n % 40, vocabulary=3)) for n in range(120)]
    items = [(n, generate_text(1000 + n, 5 + n, vocabulary=3)) for n in range(8)]
    assert run_contamination_check(
        spark, rows, items, overlap
    ) == brute_force_contamination(rows, items, overlap)


def test_handles_empty_tables(spark):
    assert run_contamination_check(spark, [(1, "a b")], [], OverlapConfig()) == [
        (1, 2, 0, [])
    ]
    assert run_contamination_check(spark, [], [(1, "a b")], OverlapConfig()) == []
