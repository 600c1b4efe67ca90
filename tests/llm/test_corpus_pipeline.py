from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from showledger.llm.segmentations import decode_ids
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    spaced_words,
)
from tests.support import make_df, sorted_rows

BENCHMARK_ITEM = generate_text(50, 20)
FOOTER = "\n".join(generate_text(60 + line, 5) for line in range(3))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    make_df(spark, "doc_id long, quality int", [(1, 1)]).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = [
        (0, f"too short\n{FOOTER}"),
        (1, f"{generate_text(1, 80)}\n{FOOTER}"),
        (2, f"{generate_text(2, 80)}\n{FOOTER}"),
        (3, f"{generate_text(1, 80)}\n{FOOTER}"),
        (4, f"{generate_text(2, 80)} and little more"),
        (5, f"{generate_text(5, 80)} {BENCHMARK_ITEM}"),
        (6, generate_text(6, 80)),
    ]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder).select(
        "doc_id", F.inline("segmentations")
    )
    assert sorted_rows(decode_ids(encoded)) == sorted_rows(
        [rows[1], (2, generate_text(2, 80)), rows[6]] * 2
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES[:-1], ids=lambda value: str(value)[:16]
)
def test_cleaning_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, folder, name, stage
):
    expected = {
        "quality_rules": [
            row for row in edge_case_rows() if len(spaced_words(row[1])) >= 50
        ],
        "near_dedup": set(edge_case_rows()),
    }
    result = stage(spark, create_documents_df(spark, edge_case_rows()), folder)
    assert result.columns == create_documents_df(spark, []).columns
    assert sorted_rows(result) == sorted_rows(
        create_documents_df(spark, expected.get(name, edge_case_rows()))
    )


def test_all_stages_handle_empty_input(spark, folder):
    docs = create_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.isEmpty()


def test_dedup_lines_recomputes_n_chars(spark, folder):
    rows = [(1, FOOTER, 0), (2, f"é\n{FOOTER}", None)]
    docs = make_df(spark, "doc_id long, text string, n_chars long", rows)
    deduplicated = corpus_pipeline.dedup_lines(spark, docs, folder)
    assert sorted_rows(deduplicated) == [(1, FOOTER, len(FOOTER)), (2, "é", 1)]
