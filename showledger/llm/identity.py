"""Row keys that identify rows even when ``doc_id`` is null or shared by different texts.

Corpus-wide operators work on hashes and join their results back to the texts on ``ROW_KEY``.
*Duplicate rows*, which have the same id and text, share a key and therefore get the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash int"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_id(), _text())


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the row key, ``doc_id`` and ``text``."""
    return docs.select(*_row_key_columns(), _doc_id(), _text())


def nest_with_row_key(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a ``doc`` struct to avoid name clashes."""
    return docs.select(*_row_key_columns(), F.struct("*").alias("doc"))


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join results to their rows with a shuffle hash join, regardless of input size.

    The results grow with the corpus, so they are never broadcast. They are much smaller than the
    texts, so using them as the build side in each partition avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), ROW_KEY, how)


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _text() -> Column:
    return F.col("text").cast("string").alias("text")


def _row_key_columns() -> tuple[Column, Column]:
    doc_id, text = _doc_id(), _text()
    return (
        F.coalesce(doc_id, F.xxhash64(text)).alias("row_id"),
        F.hash(text, text.isNull(), doc_id.isNull()).alias("row_hash"),
    )
