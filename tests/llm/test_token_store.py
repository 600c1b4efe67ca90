from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from showledger.llm import perfect_hash, queries
from showledger.llm.byte_bpe import byte_bpe
from showledger.llm.token_store import TokenStore
from showledger.llm.vocabulary_files import BYTE_BPE, read_vocabulary
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import sorted_rows
from tests.support import settings as spark_settings

FRAGMENTS = [
    *" \n\t.,'aé1\xa0\u2003\x85\x1c🙂",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "z" * 40,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(None, BYTE_BPE)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | TEXTS))
def test_chunked_encoding_matches_full_text_encoding(definition, encode, texts):
    ids, offsets = byte_bpe(definition).encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 50_000])
def test_hash_is_perfect_and_minimal(size):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(size) * 4096 - 7)
    displacements = perfect_hash.find_displacements(fingerprints)
    key_displacements = displacements[perfect_hash.compute_buckets(fingerprints, size)]
    assert sorted(
        perfect_hash.compute_slots(fingerprints, key_displacements, size)
    ) == list(range(size))


def test_token_ids_are_stored_in_key_order_and_retrievable_by_key(
    spark, encode, tmp_path
):
    rows = [(3 * n, generate_text(n, n % 40)) for n in range(300)] + edge_case_rows()
    store_dir = tmp_path / "a b%"
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenStore.write(create_documents_df(spark, rows), str(store_dir), end_id=2)
    (store_dir / "shard-of-a-lost-task.ids").write_bytes(b"left over")
    store = TokenStore.open(spark, str(store_dir))

    keyed_rows = sorted(
        ((key, text or "") for key, text in rows if key is not None), reverse=True
    )
    expected, token_stream = {}, []
    for key, text in sorted(dict(keyed_rows).items()):
        ids = [*encode(text), 2]
        expected[key] = len(token_stream), len(ids), np.array(ids, "<u4").tobytes()
        token_stream += ids
    assert len(store.shards) > 1
    payloads = [
        np.fromfile(Path(store_dir, f"{shard.name}.ids"), "<u2")
        for shard in store.shards
    ]
    assert np.concatenate(payloads).tolist() == token_stream

    lookup_rows = [*rows, *((3 * n + 1, None) for n in range(-5, 300))]
    assert sorted_rows(
        store.read(create_documents_df(spark, lookup_rows))
    ) == sorted_rows((key, *expected.get(key, (None,) * 3)) for key, _ in lookup_rows)
    assert store.get(9003).tolist() == [*encode("Word"), 2]
    assert store.get(1) is None


def test_empty_store_has_no_keys_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore.write(create_documents_df(spark, []), str(tmp_path), 2)
    docs = create_documents_df(spark, [(1, "a")])
    assert store.get(1) is None
    assert sorted_rows(store.read(docs)) == [(1, None, None, None)]
    with pytest.raises(AnalysisException):
        TokenStore.write(docs, str(tmp_path), 2)


def test_report_contains_offset_length_and_checksum(spark, encode, small_dataset):
    expected, offset = [], 0
    for doc in (
        queries.read_table(spark, small_dataset, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*encode(doc.text), 2], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_rows(queries.stored_tokens(spark, small_dataset)) == sorted_rows(
        expected
    )
