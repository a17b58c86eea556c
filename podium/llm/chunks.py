"""Encode each distinct text chunk once. A chunk is a word with its leading whitespace, or its trailing punctuation.

Most chunks in a corpus are duplicates. Arrow dictionary encoding deduplicates each slice and maps the token ids
back to every occurrence, so the tokenizer only runs on chunks missing from the Python worker's cache.
"""

from collections.abc import Callable
from itertools import islice
from string import ascii_letters
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from podium.llm.slices import bounded_ranges, value_lengths, pack_binary, unpack_strings

ID_TYPE = np.dtype("<u4")
TEXT_SLICE_BYTES = 1 << 21

# Maps chunks to a flat array of token ids and each chunk's offsets into it.
Encoding = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_MEMORY_BYTES = 160 << 20
_BYTES_PER_CACHE_ENTRY = 120
_UNCACHED_BATCH_BYTES = 1 << 17

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b'.,:;!?)"#$%&*'))
# No chunk contains whitespace after a non-whitespace character, so this safely delimits chunks in one tokenizer call.
_SEPARATOR = "\0 \0"
_CHUNKS_PER_CALL = 128


def create_worker_cache(
    spark: SparkSession, max_bytes: int = _MEMORY_BYTES
) -> Broadcast:
    """Broadcast an empty chunk cache. Each Python worker loads its own copy once and populates it across tasks.

    A cache that exceeds ``max_bytes`` evicts half of its entries, which affects performance but not results.
    """
    return spark.sparkContext.broadcast(_create_empty_cache(max_bytes))


class ChunkEncoder:
    """Encodes texts using a bounded chunk cache: a ``create_worker_cache`` broadcast value, or its own by default."""

    def __init__(self, encode_fn: Encoding, cache: SimpleNamespace | None = None):
        self._encoding = encode_fn
        self._memory = cache or _create_empty_cache(_MEMORY_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        content, offsets = unpack_strings(texts)
        chunk_offsets = _find_chunk_offsets(content, offsets)
        chunks = pack_binary(content, chunk_offsets).dictionary_encode()
        ids, id_offsets = unpack_strings(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, distinct_chunks: pa.Array) -> pa.Array:
        cache = self._memory
        while cache.bytes > cache.max_bytes:
            # Evict the newer half, since frequent chunks tend to be cached early.
            cache.ids = dict(islice(cache.ids.items(), len(cache.ids) // 2))
            cache.bytes = sum(
                len(chunk) + len(ids) + _BYTES_PER_CACHE_ENTRY
                for chunk, ids in cache.ids.items()
            )
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        sizes = value_lengths(distinct_chunks)
        packed = np.fromiter(map(cache.ids.get, chunks), object, len(chunks))
        cache_misses = np.flatnonzero(np.equal(packed, None))
        for start, end in bounded_ranges(sizes[cache_misses], _UNCACHED_BATCH_BYTES):
            batch = cache_misses[start:end]
            ids, offsets = self._encoding(
                [chunk.decode(errors="replace") for chunk in chunks[batch]]
            )
            packed[batch] = pack_binary(ids.astype(ID_TYPE), offsets).to_numpy(
                zero_copy_only=False
            )
            cache.ids.update(zip(chunks[batch], packed[batch]))
            cache.bytes += (
                sizes[batch].sum()
                + len(ids) * ID_TYPE.itemsize
                + len(batch) * _BYTES_PER_CACHE_ENTRY
            )
        return pa.array(packed, pa.large_binary())


def make_library_encoding(tokenizer_json: str) -> Encoding:
    """Return an ``Encoding`` backed by the ``tokenizers`` library that adds no special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([_SEPARATOR])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            joined = _SEPARATOR.join([*chunks[start : start + _CHUNKS_PER_CALL], ""])
            ids += tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, ID_TYPE)
        chunk_ends = np.flatnonzero(ids == separator_id)
        return np.delete(ids, chunk_ends), np.append(
            0, chunk_ends - np.arange(len(chunk_ends))
        )

    return encode


def build_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build the token id column: an integer list per row or, if ``packed``, four little-endian bytes per id."""
    if packed:
        return pack_binary(ids, offsets).cast(pa.binary())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))


def id_column_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _create_empty_cache(max_bytes: int) -> SimpleNamespace:
    return SimpleNamespace(ids={}, bytes=0, max_bytes=max_bytes)


def _find_chunk_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find chunk boundaries: between texts, at ASCII whitespace after non-whitespace, at punctuation after a letter."""
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # In UTF-8, all non-ASCII whitespace is either C2 plus one byte, or E1, E2 or E3 plus two bytes.
    lead_byte = content[np.maximum(starts - 3, 0)]
    may_follow_space = (content[np.maximum(starts - 2, 0)] == 0xC2) | (
        (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[starts[~may_follow_space]] = True
    punct_candidates = np.flatnonzero((content[1:] > 0x20) & (content[1:] < 0x40)) + 1
    is_boundary[
        punct_candidates[
            _ENDS_WORD[content[punct_candidates]]
            & _IS_LETTER[content[punct_candidates - 1]]
        ]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
