"""Check that thousands of duplicate rows do not cause a quadratic join explosion."""

from __future__ import annotations

import re
import threading
from collections import Counter

import pytest

from showledger.llm.contamination import find_contamination, drop_contaminated_docs
from showledger.llm.near_duplicates import (
    find_near_duplicate_groups,
    drop_near_duplicates,
)
from showledger.llm.repeated_lines import remove_repeated_lines
from showledger.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import make_df, sorted_rows

REPEATS = 5000
TIMEOUT_SECONDS = 120
WORDS = generate_text(1, 120, vocabulary=10**9).split()


@pytest.fixture(autouse=True)
def deadline(spark):
    """Cancel Spark jobs on timeout so that quadratic work fails instead of running for hours."""
    timer = threading.Timer(TIMEOUT_SECONDS, spark.sparkContext.cancelAllJobs)
    timer.start()
    yield
    timer.cancel()


@pytest.fixture
def docs(spark):
    text = "\n".join(WORDS)
    return create_documents_df(spark, [(1, text), (None, f"{text}\ntail")] * REPEATS)


def assert_each_repeated(result, *expected_rows: tuple) -> None:
    assert Counter(sorted_rows(result)) == dict.fromkeys(expected_rows, REPEATS)


def test_near_duplicates(docs):
    assert_each_repeated(
        find_near_duplicate_groups(docs), (1, 116, 1, True), (None, 117, 1, False)
    )


def test_near_duplicate_filter_deduplicates_before_shuffle(docs, capsys):
    deduplicated_docs = drop_near_duplicates(docs)
    deduplicated_docs.explain()
    assert re.search(
        r"Exchange hash.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )
    assert sorted_rows(deduplicated_docs.select("doc_id")) == [(1,)]


def test_contamination_filter_with_passage_shared_by_all_items(spark, docs):
    items = [(item_id, " ".join(WORDS[:100])) for item_id in range(REPEATS)]
    assert drop_contaminated_docs(
        docs, make_df(spark, "item_id long, text string", items)
    ).isEmpty()


def test_contamination_with_duplicate_benchmark_items(spark, docs):
    benchmark = make_df(
        spark, "item_id long, text string", [(7, " ".join(WORDS[:100]))] * REPEATS
    )
    result = find_contamination(docs, benchmark).selectExpr(
        "doc_id", "n_hit", "string(item_ids)"
    )
    assert_each_repeated(result, (1, 100, "[7]"), (None, 100, "[7]"))


def test_contamination_with_repeated_ngrams_within_item(spark):
    repetitive_text = "again " * 10 * REPEATS
    benchmark = make_df(spark, "item_id long, text string", [(7, repetitive_text)])
    result = find_contamination(
        create_documents_df(spark, [(1, repetitive_text)]), benchmark
    )
    assert sorted_rows(result.select("doc_id", "n_hit", "item_ids")) == [
        (1, 10 * REPEATS, ["7"])
    ]


def test_repeated_lines(docs):
    result = remove_repeated_lines(docs).select("doc_id", "n_removed")
    assert_each_repeated(result, (1, 0), (None, 120))


def test_repeated_spans(docs):
    result = remove_repeated_spans(docs).select("doc_id", "n_removed")
    assert_each_repeated(result, (1, 120), (None, 121))
