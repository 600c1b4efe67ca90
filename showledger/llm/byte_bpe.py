"""Byte-level BPE using the ``tokenizers`` library, with a cache for frequent words."""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from showledger.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    is_run_start,
)

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 32
_BYTES_PER_CALL = 2048


def _build_safe_split_table() -> np.ndarray:
    """Build a ``[left, right]`` lookup table of byte pairs that the pre-tokenizer always splits."""
    whitespace_end_bytes = [
        chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()
    ]
    is_safe = np.zeros((256, 256), bool)
    is_safe[:, list(b" \n")] = True
    is_safe[whitespace_end_bytes] = False
    is_safe[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    return is_safe


_SAFE_SPLIT_TABLE = _build_safe_split_table()


class ByteBpe:
    """Caching encoder that produces the same token ids as the library does for whole texts.

    Texts are split at boundaries that no token can span, and only uncached chunks are encoded.
    Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if config["normalizer"] or not expected.items() <= pre_tokenizer.items():
            raise ValueError(
                "Expected a byte-level tokenizer without normalizer or prefix space"
            )
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError("Added tokens must be special ones")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        # A byte-level token has one character for each byte.
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, bounds = get_string_buffers(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = _SAFE_SPLIT_TABLE.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        chunks = pc.dictionary_encode(to_binary_array(data, split_offsets))
        packed, offsets = get_string_buffers(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        text_offsets = (
            offsets[np.searchsorted(split_offsets, bounds)] // self.id_type.itemsize
        )
        return packed.view(self.id_type), text_offsets

    def _packed_ids(self, unique_chunks: pa.Array) -> pa.Array:
        chunks = unique_chunks.to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self._known.get, chunks)), pa.large_binary())
        if not packed.null_count:
            return packed
        is_cache_miss = packed.is_null()
        encoded = self._encode_chunks(unique_chunks.filter(is_cache_miss))
        new_entries = zip(
            chunks[is_cache_miss.to_numpy(False)], encoded.to_numpy(False)
        )
        cacheable = (
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_CHUNK_BYTES
        )
        self._known.update(islice(cacheable, _MAX_CACHED_CHUNKS - len(self._known)))
        return pc.replace_with_mask(packed, is_cache_miss, encoded)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating those that meet at a safe split to halve tokenizer time."""
        data, offsets = get_string_buffers(chunks)
        starts, text = offsets[:-1], data.tobytes()
        is_split = (
            is_run_start(starts // _BYTES_PER_CALL)
            | ~_SAFE_SPLIT_TABLE[data[starts - 1], data[starts]]
        )
        ids: list[int] = []
        for start, end in pairwise([*starts[is_split].tolist(), len(text)]):
            ids += self._tokenizer.encode(
                text[start:end].decode(), add_special_tokens=False
            ).ids
        packed = np.array(ids, self.id_type)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[packed]), offsets
        )
        return to_binary_array(packed, id_offsets * self.id_type.itemsize)


@lru_cache(maxsize=1)
def byte_bpe(tokenizer_json: bytes) -> ByteBpe:
    """Return the per-process tokenizer, so that its chunk cache is reused across tasks."""
    return ByteBpe(tokenizer_json)
