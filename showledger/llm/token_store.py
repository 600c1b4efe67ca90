"""Store a tokenized corpus as raw binary shards sorted by key, with constant-time key lookup.

Executors read and write the shards (see ``token_shard``) through Arrow file systems. Spark commits
a Parquet manifest listing the valid shards, so orphaned files from failed or retried tasks are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.llm.arrays import to_binary_array, lengths_to_offsets, is_run_start
from showledger.llm.batches import Columns, map_batches, slices_by_size, text_slices
from showledger.llm.byte_bpe import ByteBpe, byte_bpe
from showledger.llm.identity import select_id_and_text
from showledger.llm.token_shard import Shard
from showledger.llm.vocabulary_files import BYTE_BPE, read_vocabulary
from showledger.toolkit.filesystem import FileSystem
from showledger.toolkit.frames import filter_not_null

_MANIFEST_SCHEMA = (
    "name string, first_key long, n_docs long, n_tokens long, id_type string"
)
_TEXT_BYTES_PER_STEP = 2 << 20
_IDS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A handle to a stored corpus. Holds the manifest, with one row per task that wrote a shard."""

    folder: str
    shards: list[Shard]
    first_keys: np.ndarray
    first_tokens: np.ndarray

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        tokenizer_path: str | None = None,
    ) -> TokenStore:
        """Tokenize each full text, append ``end_id``, and write the IDs by ascending ``doc_id``.

        Null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the text that
        sorts first. Rows with a null ID cannot be looked up and are dropped. Empty input produces a
        store with no shards. Other columns are ignored. A directory can hold only one store.
        """
        spark = docs.sparkSession
        tokenizer_json = spark.sparkContext.broadcast(
            read_vocabulary(tokenizer_path, BYTE_BPE)
        )
        if not 0 <= end_id < ByteBpe(tokenizer_json.value).id_count:
            raise ValueError(f"The vocabulary has no id {end_id}")
        fs = FileSystem(spark, folder)
        folder = fs.qualified(folder)
        fs.add_folder(folder)

        def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = _encode_batches(batches, byte_bpe(tokenizer_json.value), end_id)
            if first_chunk := next(chunks, None):
                shard = Shard.write(folder, chain([first_chunk], chunks))
                yield {name: [value] for name, value in asdict(shard).items()}

        partitioned_docs = filter_not_null(
            select_id_and_text(docs), "doc_id"
        ).repartitionByRange("doc_id")
        sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
        map_batches(sorted_docs, write_shard, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        folder = FileSystem(spark, folder).qualified(folder)
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()
        )
        shards = sorted(
            (Shard(*row) for row in manifest), key=lambda shard: shard.first_key
        )
        first_keys = np.array([shard.first_key for shard in shards], np.int64)
        token_counts = np.array([shard.n_tokens for shard in shards], np.int64)
        return cls(folder, shards, first_keys, lengths_to_offsets(token_counts))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if missing. Uses three small reads, no Spark."""
        (result,) = self._look_up(pa.array([doc_id], pa.int64()))
        ids = result["ids"][0].as_py()
        return None if ids is None else np.frombuffer(ids, "<u4")

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` of every row.

        Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
        ``ids`` (packed little-endian unsigned 32-bit integers). The last three are null if the key
        is null or not found.
        """
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)

        def look_up_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from broadcast_store.value._look_up(batch["doc_id"])

        # Keys are far smaller than the data they fetch, so partitions must not be coalesced by size.
        lookup_keys = keys.select(F.col("doc_id").cast("long"))
        partitioned_keys = lookup_keys.repartitionByRange(
            max(1, len(self.shards)), "doc_id"
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            partitioned_keys.sortWithinPartitions("doc_id"), look_up_batches, schema
        )

    def _look_up(self, doc_ids: pa.Array) -> Iterator[Columns]:
        keys = doc_ids.fill_null(0).to_numpy()
        shard_indices = np.searchsorted(self.first_keys, keys, side="right") - 1
        shard_indices[doc_ids.is_null().to_numpy(zero_copy_only=False)] = -1
        if len(unmatched_keys := doc_ids.filter(shard_indices < 0)):
            yield {"doc_id": unmatched_keys, "ids": pa.nulls(len(unmatched_keys))}
        for shard_index in np.unique(shard_indices[shard_indices >= 0]):
            shard = self.shards[shard_index]
            shard_keys = keys[shard_indices == shard_index]
            offsets, lengths = shard.locate(self.folder, shard_keys)
            for row_slice in slices_by_size(lengths, _IDS_PER_STEP):
                ids = shard.ids(
                    self.folder, offsets[row_slice], lengths[row_slice]
                ).astype("<u4")
                is_missing = lengths[row_slice] == 0
                yield {
                    "doc_id": shard_keys[row_slice],
                    "start": pa.array(
                        self.first_tokens[shard_index] + offsets[row_slice],
                        mask=is_missing,
                    ),
                    "n_tokens": pa.array(lengths[row_slice], mask=is_missing),
                    "ids": pc.if_else(
                        is_missing,
                        None,
                        to_binary_array(
                            ids, 4 * lengths_to_offsets(lengths[row_slice])
                        ),
                    ),
                }


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokenize the first row per key, yielding (keys, lengths, IDs) a few megabytes at a time."""
    last_key = None
    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_BYTES_PER_STEP):
            keys = batch["doc_id"][row_slice].to_numpy()
            is_first = is_run_start(keys)
            is_first[0], last_key = keys[0] != last_key, keys[-1]
            ids, offsets = tokenizer.encode(batch["text"][row_slice].filter(is_first))
            yield keys[is_first], np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], end_id
            )
