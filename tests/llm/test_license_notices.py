from __future__ import annotations

import random

import pytest

from showledger.llm import queries
from showledger.llm.license_notices import Notice, find_notices
from tests.llm.corpora import (
    alphanumeric_words,
    create_documents_df,
    edge_case_rows,
    generate_text,
    ngrams,
)
from tests.support import sorted_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(phrase: str, rng: random.Random) -> str:
    """Return the phrase with up to four random typos."""
    for _ in range(rng.randrange(5)):
        pos = rng.choice([0, len(phrase) - 1, len(phrase), rng.randrange(len(phrase))])
        replacement = rng.choice(["", "x", "e", " "])
        phrase = phrase[:pos] + replacement + phrase[pos + rng.randrange(2) :]
    return phrase


def test_min_edit_distance_matches_brute_force(spark):
    notice = Notice("reserved", "all rights reserved", 2)
    rng = random.Random(1)
    noisy_phrases = [add_typos(notice.phrase, rng) for _ in range(600)]
    texts = [
        f"{generate_text(n, n % 3)} {phrase} {'a' * (n % 2)}"
        for n, phrase in enumerate(noisy_phrases)
    ]
    for doc_id, _, matches in find_notices(
        create_documents_df(spark, enumerate(texts)), [notice]
    ).collect():
        words = alphanumeric_words(texts[doc_id])
        phrases = [
            " ".join(ngram) for size in range(1, 7) for ngram in ngrams(words, size)
        ]
        min_distance = min(edit_distance(phrase, notice.phrase) for phrase in phrases)
        assert [match.edits for match in matches] == (
            [min_distance] if min_distance <= 2 else []
        ), texts[doc_id]
        for match in matches:
            matched_phrase = " ".join(words[match.first_word :][: match.n_words])
            assert edit_distance(matched_phrase, notice.phrase) == min_distance


def test_byte_offsets_refer_to_original_text(spark):
    text = "Größe © GNU General\nPublik  License; CC-BY 4.0"
    (row,) = find_notices(create_documents_df(spark, [(1, text)])).collect()
    assert [
        (m.label, m.edits, text.encode()[m.byte_start : m.byte_end])
        for m in row.notices
    ] == [
        ("gpl", 1, b"General\nPublik  License"),
        ("cc-by", 0, b"CC-BY"),
    ]


def test_report_counts_exact_matches_and_includes_fuzzy_labels(spark, tmp_path):
    texts = [
        "cc by cc by_CC BY, acc by, cc bye. All rights reserved all rights reserved",
        "al rights reservd under the MIT license",
        "general publik license",
        f"{generate_text(0, 20_000)} General Public License",
    ]
    docs = create_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    no_match_values = 0, None, None, "", "", 0.0, 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted_rows(queries.license_labels(spark, str(tmp_path))) == sorted_rows(
        [
            (0, 16, 5, 0, 13, "cc-by,reserved", "cc-by,reserved", 1.0, 5),
            (1, 7, 0, None, None, "", "mit,reserved", 1.0, 2),
            (2, 3, 0, None, None, "", "gpl", 1 - 1 / 22, 1),
            (3, 20_003, 1, 20_000, 20_000, "gpl", "gpl", 1.0, 1),
            *(
                (doc_id, len(alphanumeric_words(text)), *no_match_values)
                for doc_id, text in edge_case_rows()
            ),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_notices(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "phrase, edits", [("CC BY", 0), ("cc-by", 0), ("", 0), ("cc by", 3)]
)
def test_rejects_phrases_that_never_or_always_match(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)
