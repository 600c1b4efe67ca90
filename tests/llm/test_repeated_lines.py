from __future__ import annotations

from showledger.llm.repeated_lines import remove_repeated_lines, apply_line_dedup
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text, ngrams
from tests.support import sorted_rows


def test_dedup_of_random_lines_matches_sequential_scan(spark, large_tables):
    rows = [
        (n, generate_text(n, 1 + n % 25, vocabulary=9).replace(" ", "\n"))
        for n in range(120)
    ]
    rows.append((500, generate_text(500, 30_000, vocabulary=40).replace(" ", "\n")))
    seen, expected = set(), []
    for doc_id, text in rows:
        lines, removed_positions = text.split("\n"), set()
        for start, window in enumerate(ngrams(lines, 3)):
            removed_positions.update(range(start, start + 3) if window in seen else ())
            seen.add(window)
        remaining_lines = [
            line for pos, line in enumerate(lines) if pos not in removed_positions
        ]
        expected.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(removed_positions))
        )
    assert sorted_rows(
        remove_repeated_lines(create_documents_df(spark, rows))
    ) == sorted_rows(expected)


def test_preserves_blank_windows_and_orders_null_ids_last(spark):
    rows = [
        (None, "a\nb\nc\nz"),
        (7, "a\nb\nc"),
        (8, "a\nb\nc\n"),
        (8, "a\nb\nc\n"),
        (9, "a\nb"),
    ]
    rows += [(10, "x\n\n \n\n\n \n\ny"), (11, "k\nk\nk\nk\nm")]
    docs = create_documents_df(spark, rows)
    expected = [(None, "z"), (7, "a\nb\nc"), (9, "a\nb"), rows[5], (11, "k\nm")]
    result = remove_repeated_lines(docs).select("doc_id", "text")
    assert sorted_rows(result) == sorted_rows([*expected, (8, ""), (8, "")])
    assert sorted_rows(apply_line_dedup(docs)) == sorted_rows(
        create_documents_df(spark, expected)
    )


def test_keeps_shared_window_once_when_texts_have_same_id(spark):
    docs = create_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")])
    assert sorted_rows(remove_repeated_lines(docs).select("n_removed")) == [(0,), (3,)]


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    docs = create_documents_df(spark, edge_case_rows())
    assert sorted_rows(apply_line_dedup(docs)) == sorted_rows(docs)
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
