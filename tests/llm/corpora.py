"""Small synthetic corpora and text helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Row = tuple[int | None, str | None]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row_id row_hash doc count start starts lines kept n_words n_removed n_shingles node group "
    "copy leader places seed shard size anchor shingle ids"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[Row]:
    """Return rows with null, extreme and reused IDs, duplicates, and empty, long or Unicode text."""
    duplicate_text = generate_text(901, 60).replace(" w1", "\nw1")
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "Word"),
        (9004, "ÄÖÜ Straße 東京 🙂 a\xa0b c\u2003d\x00e ▁ \x85f\x1cg"),
        (9005, generate_text(900, 30_000)),
        (9006, "x" * 300 + " " + "x" * 299 + "y"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, generate_text(902, 70)),
        (9008, generate_text(903, 70)),
        (None, generate_text(904, 70)),
        (None, generate_text(905, 70)),
        (None, None),
        (-(2**63), generate_text(906, 55)),
        (2**63 - 1, generate_text(907, 55)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(tokens: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]
