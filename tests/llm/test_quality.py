from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from showledger.llm.isolation_forest import IsolationForest
from showledger.llm.quality import evaluate_quality, drop_low_quality_docs
from showledger.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    ngrams,
    spaced_words,
)
from tests.support import make_df, sorted_rows

LABELS_SCHEMA = "doc_id long, quality int, n_words string"


def expected_base_columns(text: str | None) -> tuple:
    words = spaced_words(text)
    trigrams = ngrams(spaced_words(text), 3)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_and_base_rules_with_edge_case_rows_and_labels(spark, tmp_path):
    passage = generate_text(1, 25)
    texts = [
        "a a a a",
        "a\n\n \na\n \na \r\na",
        "#*$%&|<>!",
        generate_text(2, 49),
        generate_text(2, 50),
    ]
    texts += [
        f"{passage} {generate_text(3, 50)} {passage}",
        f"{passage} {generate_text(3, 49)} {passage}",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    labels = [(4, 1, ""), (4, 1, ""), (5, None, ""), (None, 0, "")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted_rows(
        quality_verdicts(spark, str(tmp_path)).drop("anomaly_score")
    ) == sorted_rows(
        (doc_id, *expected_base_columns(text), not expected_base_columns(text)[-1])
        for doc_id, text in rows
    )


def test_held_out_predictions_match_labels(spark, medium_dataset):
    docs, labels = (
        read_table(spark, medium_dataset, name) for name in ("documents", "labels")
    )
    is_train = F.xxhash64("doc_id", F.lit("split")) > 0
    predictions = evaluate_quality(docs, labels.filter(is_train))
    held_out = predictions.filter("NOT base_failed").join(
        labels.filter(~is_train), "doc_id"
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05

    filtered_docs = drop_low_quality_docs(docs, labels.filter(is_train))
    assert sorted_rows(filtered_docs) == sorted_rows(
        docs.join(predictions.filter("kept"), "doc_id", "left_semi")
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        create_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    ).isEmpty()


def test_isolation_forest_scores_outliers_higher_than_inliers():
    features = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest(features, trees=100, rows_per_tree=256, seed=0)
    inlier_score, borderline_score, outlier_score = forest.scores(
        np.array([[0.0, 0, 0], [1.5, -1.5, 1.5], [6, -6, 6]])
    )
    assert inlier_score < 0.45 < borderline_score < 0.65 < outlier_score


def test_identical_rows_get_neutral_anomaly_score():
    forest = IsolationForest(np.ones((50, 2)), trees=10, rows_per_tree=256, seed=0)
    assert np.allclose(forest.scores(np.ones((3, 2))), 0.5)
