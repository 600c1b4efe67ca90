"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a session, the previous stage's output and the dataset directory, which contains
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
whatever their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.llm.bottom_k import SimilarityConfig
from showledger.llm.contamination import drop_contaminated_docs
from showledger.llm.near_duplicates import drop_near_duplicates
from showledger.llm.quality import drop_low_quality_docs
from showledger.llm.queries import read_table
from showledger.llm.repeated_lines import apply_line_dedup
from showledger.llm.segmentations import sample_segmentations
from showledger.toolkit.checkpoints import checkpointed, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents. Null and empty texts count as short."""
    return drop_low_quality_docs(docs, read_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become empty.

    Null and empty texts pass through unchanged, duplicate rows get identical edits, and
    ``n_chars`` is recomputed if present.
    """
    deduped_df = apply_line_dedup(docs, window=3)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Texts with no words never match, so they are retained. Null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with the benchmark. Null and empty texts are kept."""
    return drop_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per row.

    A null or empty text gets a single empty encoding.
    """
    return sample_segmentations(docs, samples=2)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return checkpointed(final_stage(spark, docs, sf_dir))
