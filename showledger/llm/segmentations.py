"""Sample distinct SentencePiece segmentations of each text for subword regularization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.llm.arrays import to_list_array, to_struct_array
from showledger.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_text_slices,
    slices_by_size,
)
from showledger.llm.gumbel_search import GumbelSearch
from showledger.llm.identity import select_id_and_text
from showledger.llm.lattice import Lattice
from showledger.llm.pieces import SentencePieceVocab
from showledger.llm.vocabulary_files import SENTENCEPIECE, read_vocabulary

_RESULT_SCHEMA = (
    "doc_id long, "
    "segmentations array<struct<ids array<int>, log_prob double, log_inclusion double>>, "
    "round_trips boolean"
)


def sample_segmentations(
    docs: DataFrame,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    Returns one row per input row with ``doc_id``, ``segmentations`` in sampling order, and
    ``round_trips``, which is true if they all decode to the original text. Each segmentation has
    ``ids``, ``log_prob`` and ``log_inclusion`` (its log inclusion probability); weighting by
    ``exp(log_prob - log_inclusion)`` gives unbiased means. A higher ``alpha`` favors fewer, more
    frequent pieces.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so task retries and duplicate
    rows produce the same result. A null ID is treated like any other key. Null or empty text has a
    single segmentation with no token IDs. If candidate pieces overlap continuously for more than
    512 bytes, as in a long run of one letter, every segmentation has a forced boundary every 512
    bytes. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("At least one sample must be drawn")
    vocab = _broadcast_pieces(docs, model_path)

    def sample_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].fill_null("")
        search = GumbelSearch(
            Lattice(vocab.value, texts, alpha), batch["seed"].to_numpy()
        )
        draws = [search.draw() for _ in range(samples)]
        text_indices = np.concatenate([draw.texts for draw in draws])
        fields = {
            "ids": pa.concat_arrays([draw.ids for draw in draws]),
            "log_prob": np.concatenate([draw.log_probs for draw in draws]),
            "log_inclusion": np.concatenate(
                [search.log_inclusion(draw) for draw in draws]
            ),
        }
        segmentations = to_struct_array(fields)
        grouped_by_text = segmentations.take(np.argsort(text_indices, kind="stable"))
        is_mismatch = pc.not_equal(
            vocab.value.decode(fields["ids"]), texts.take(text_indices)
        )
        return {
            "doc_id": batch["doc_id"],
            "segmentations": to_list_array(grouped_by_text, np.bincount(text_indices)),
            "round_trips": np.bincount(
                text_indices, is_mismatch.to_numpy(zero_copy_only=False)
            )
            == 0,
        }

    seeded_docs = select_id_and_text(docs).withColumn(
        "seed", F.xxhash64(F.lit(seed), "doc_id")
    )
    return map_text_slices(
        seeded_docs,
        sample_batch,
        _RESULT_SCHEMA,
        slice_bytes=max(1, 3 * SLICE_BYTES // (1 + samples)),
    )


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to null. Control IDs and null elements are skipped, and an
    out-of-vocabulary ID raises an error.
    """
    vocab = _broadcast_pieces(df, model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slices_by_size(sizes, SLICE_BYTES):
                texts = vocab.value.decode(batch["ids"][row_slice])
                yield {"doc_id": batch["doc_id"][row_slice], "text": texts}

    input_df = df.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return map_batches(input_df, decode_batches, "doc_id long, text string")


def _broadcast_pieces(
    df: DataFrame, model_path: str | None
) -> Broadcast[SentencePieceVocab]:
    vocab = SentencePieceVocab(read_vocabulary(model_path, SENTENCEPIECE))
    return df.sparkSession.sparkContext.broadcast(vocab)
