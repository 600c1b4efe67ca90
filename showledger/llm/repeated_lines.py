"""Deduplicate sequences of lines across a corpus, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.identity import (
    ROW_KEY,
    select_keyed_text,
    join_on_row_key,
    nest_with_row_key,
)
from showledger.toolkit.checkpoints import checkpointed, scratch_tables

_DIGEST_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate sequences of ``window`` consecutive lines, keeping the first occurrence of each.

    Lines are split on ``\\n`` and compared exactly, using a 128-bit hash of each window.
    Occurrences are ordered by ``doc_id`` (nulls last, ties broken by text hash), then by line.
    Windows overlap and are evaluated on the original input: a line is removed if any duplicate
    window covers it. Whitespace-only windows are ignored, and a text with fewer than ``window``
    lines has no windows.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed`` for each row. Null
    text stays null and, like empty text, has no lines. Duplicate rows count as one document, so
    each gets the same result as if it appeared once. Other columns are ignored.
    """
    return _with_deduplicated_lines(docs, window).select(
        "doc.doc_id", "text", "n_lines", "n_removed"
    )


def apply_line_dedup(docs: DataFrame, window: int = 3) -> DataFrame:
    """Apply ``remove_repeated_lines``, preserving all columns and dropping rows that become blank."""
    became_blank = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    updated_doc = F.col("doc").withField("text", F.col("text"))
    return (
        _with_deduplicated_lines(docs, window)
        .filter(~became_blank)
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )


def _with_deduplicated_lines(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one line")
    text, starts = F.col("doc.text"), F.col("starts")
    return (
        join_on_row_key(
            nest_with_row_key(docs), _find_duplicate_windows(docs, window), "left"
        )
        .withColumn("lines", _split_lines(text))
        .withColumn(
            "kept",
            F.coalesce(_lines_outside_windows(F.col("lines"), starts, window), "lines"),
        )
        .select(
            "doc",
            F.when(starts.isNull(), text)
            .otherwise(F.array_join("kept", "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        )
    )


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the sorted ``starts`` of previously seen windows for each row that contains any."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        windows = checkpoint(_build_line_windows(docs, window))
        # Checkpoint so the join reads two plain shuffles and Spark can split skewed window hashes.
        repeated_windows = checkpoint(
            windows.groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("place").alias("first"), F.count("*").alias("count"))
            .filter(F.col("count") > 1)
        )
        return checkpointed(
            windows.join(repeated_windows, _DIGEST_COLUMNS)
            .filter(F.col("place") > F.col("first"))
            .select("place.*")
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_set("start")).alias("starts"))
        )


def _build_line_windows(docs: DataFrame, window: int) -> DataFrame:
    n_windows = F.greatest(F.size("lines") - window + 1, F.lit(0))
    field_names = [f"line_{offset}" for offset in range(window)]
    shifted_lines = [
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(field_names)
    ]
    return (
        select_keyed_text(docs)
        .withColumn("lines", _split_lines(F.col("text")))
        .select(
            "doc_id",
            *ROW_KEY,
            F.posexplode(F.arrays_zip(*shifted_lines)).alias("start", "run"),
        )
        .withColumn(
            "run", F.concat_ws("\n", *(F.col("run")[name] for name in field_names))
        )
        .filter(F.col("run").rlike(r"\S"))
        .select(
            *(
                F.xxhash64(F.lit(digest_col), "run").alias(digest_col)
                for digest_col in _DIGEST_COLUMNS
            ),
            F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY, "start").alias(
                "place"
            ),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _lines_outside_windows(lines: Column, starts: Column, window: int) -> Column:
    """Return the lines not covered by any window. Overlapping or adjacent windows leave no gap."""
    prev_starts = F.concat(F.array(F.lit(-window)), starts)
    next_starts = F.concat(starts, F.array(F.size(lines)))

    def slice_gap(prev_start: Column, next_start: Column) -> Column:
        return F.slice(
            lines,
            prev_start + window + 1,
            F.greatest(next_start - prev_start - window, F.lit(0)),
        )

    return F.flatten(F.zip_with(prev_starts, next_starts, slice_gap))
