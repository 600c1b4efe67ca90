"""Queries that run each operator on a full table in a dataset folder, with production settings.

The folder contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
When an operator's output is large, the query returns digests that can be compared across runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.llm.bottom_k import SimilarityConfig
from showledger.llm.contamination import OverlapConfig, find_contamination
from showledger.llm.license_notices import find_notices
from showledger.llm.main_text import extract_main_text
from showledger.llm.near_duplicates import find_near_duplicate_groups
from showledger.llm.quality import evaluate_quality
from showledger.llm.repeated_lines import remove_repeated_lines
from showledger.llm.repeated_spans import remove_repeated_spans
from showledger.llm.segmentations import sample_segmentations
from showledger.llm.token_store import TokenStore
from showledger.llm.virtual_slots import SlotMaps, assign_shards
from showledger.toolkit.checkpoints import get_checkpoint_dir

_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
_END_ID = 2
_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the license notices found in every document.

    The *base* columns cover exact matches of the three most common phrases; ``labels`` covers all
    notices. ``score`` is ``1 - edits / phrase length`` for the best match, or 0 if there is none.
    """

    def concat_labels(notices: Column | str) -> Column:
        distinct_labels = F.array_distinct(
            F.transform(notices, lambda notice: notice["label"])
        )
        return F.array_join(F.sort_array(distinct_labels), ",")

    base_notices = F.filter(
        "notices", lambda n: n["phrase"].isin(*_BASE_PHRASES) & (n["edits"] == 0)
    )
    scores = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return find_notices(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["first_word"]).alias("first_word"),
        F.array_max(base_notices["first_word"]).alias("last_word"),
        concat_labels(base_notices).alias("base_labels"),
        concat_labels("notices").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
        F.size("notices").cast("long").alias("n_notices"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and read each back by key for verification."""
    docs = read_table(spark, folder, "documents")
    tokens = TokenStore.write(docs, _unique_folder_path(spark, "tokens"), _END_ID).read(
        docs
    )
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings of every document, one per training epoch."""
    return sample_segmentations(read_table(spark, folder, "documents"), samples=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each document is suitable for training, and include the underlying counts."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    prediction_cols = "base_failed", "kept", "anomaly_score"
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_cols, *prediction_cols
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of 35+ words; return word counts and a digest of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_spans(
        read_table(spark, folder, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, OverlapConfig(window=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), window=3)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a ``shard`` (one of eight of near-equal size) and a position (``slot``).

    ``law`` names the sharding strategy, which is to balance by bytes. The shard cannot be derived
    from the key alone, so ``grown_shard`` is null.
    """
    slot_maps = SlotMaps(spark, _unique_folder_path(spark, "slot-maps"))
    return assign_shards(
        read_table(spark, folder, "documents"), slot_maps, _SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), similarity
    )


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
