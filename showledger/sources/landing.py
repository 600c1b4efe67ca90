"""Landing CSV files, split into record blocks that tasks can parse independently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.csv_text import (
    first_record,
    split_blocks,
    strip_byte_order_mark,
)
from showledger.model import BIGINT, DATE, TEXT, TIMESTAMP, build_schema

LANDING_SCHEMA = build_schema(
    file_id=BIGINT, delivery_date=DATE, file_name=TEXT, arrived_at=TIMESTAMP, body=TEXT
)
FILE_COLUMNS = ("file_id", "delivery_date", "file_name")
RECORDS_PER_BLOCK = 1000

# Salt each export into _LANES buckets for parsing, plus _LANES more per _BLOCKS_PER_LANES blocks in a file.
_LANES, _BLOCKS_PER_LANES = 3, 256


@dataclass(frozen=True)
class CsvFiles:
    """A lazily read set of delivered CSV files from any source.

    ``listing`` has one row per file: ``FILE_COLUMNS``, an optional ``path``, and a ``stamp``
    used for change detection. ``read`` converts a listing into a manifest and record blocks.
    ``date_format`` is a Spark datetime pattern for dates that are not formatted as yyyy-MM-dd.
    """

    listing: DataFrame
    read: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    date_format: str | None = None

    def only(self, condition: Column) -> CsvFiles:
        return replace(self, listing=self.listing.filter(condition))

    @property
    def manifest(self) -> DataFrame:
        """The file listing with ``size_bytes``, an MD5 ``checksum``, and ``header``.

        The header is the first record: empty if the file has none, and null if it is unreadable.
        """
        return self._contents[0]

    @property
    def blocks(self) -> DataFrame:
        """One row per block: ``FILE_COLUMNS``, ``header``, ascending ``block_number`` and ``block``."""
        return self._contents[1]

    @cached_property
    def _contents(self) -> tuple[DataFrame, DataFrame]:
        return self.read(self.listing)


def from_landing_table(
    landing_df: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> CsvFiles:
    """Build ``CsvFiles`` from a table with one row per file and its full text in ``body``."""
    metadata_columns = {
        "path": F.lit(None).cast("string"),
        "stamp": F.coalesce(F.md5("body"), F.lit("")),
    }
    return CsvFiles(
        landing_df.withColumns(metadata_columns),
        partial(_parse_file_bodies, records_per_block),
    )


def _parse_file_bodies(
    records_per_block: int, listing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the file manifest and split each file body into record blocks.

    File sizes are skewed, so the task that reads a body only finds record boundaries. Blocks are
    then rebalanced by export and salt, which distributes the much more expensive parsing without
    every task writing a small file for every export. Spark splits any oversized partitions.
    """
    body = F.col("body")
    block_number = F.col("block_number")
    text = strip_byte_order_mark(body)
    manifest_df = listing.select(
        *FILE_COLUMNS,
        "path",
        "stamp",
        F.octet_length(body).cast("bigint").alias("size_bytes"),
        F.md5(body).alias("checksum"),
        first_record(text).alias("header"),
    )
    salt = F.pmod(F.hash("file_id", block_number), _LANES) + _LANES * F.floor(
        block_number / _BLOCKS_PER_LANES
    )
    blocks_df = (
        listing.select(
            *FILE_COLUMNS, split_blocks(text, records_per_block).alias("blocks")
        )
        .withColumn("header", first_record(F.get("blocks", 0)))
        .select("*", F.posexplode_outer("blocks").alias("block_number", "block"))
        .drop("blocks")
        .filter(block_number > 0)
        .withColumn("lane", salt)
        .hint("rebalance", "delivery_date", "file_name", "lane")
        .drop("lane")
    )
    return manifest_df, blocks_df
