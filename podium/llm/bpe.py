"""Encode text to BPE token ids and decode it, in a single pass without a shuffle.

Output matches the ``tokenizers`` library for the same tokenizer file, with no special tokens added or skipped.
See ``merges`` for the algorithm and ``tokenizer_file`` for the default ``tokenizer_path``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.bpe_codec import BpeCodec
from podium.llm.chunks import (
    ChunkEncoder,
    build_id_column,
    id_column_type,
    create_worker_cache,
)
from podium.llm.slices import value_lengths, map_slices, sizes_to_offsets
from podium.llm.tokenizer_file import read_tokenizer

# Keep the cache small: Spark reuses Python workers, which retain much of their allocated memory during later jobs.
_CHUNK_CACHE_BYTES = 48 << 20


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``. Null or empty text yields no tokens.

    The ids are an array or, if ``packed``, a single binary value of little-endian unsigned 32-bit integers.
    ``with_decoded`` adds a ``decoded`` column with the decoded text, avoiding a second round trip to Python.
    """
    codec = BpeCodec(read_tokenizer(tokenizer_path))
    cache = create_worker_cache(docs.sparkSession, _CHUNK_CACHE_BYTES)

    def init_task() -> Callable[[pa.Array], list]:
        encoder = ChunkEncoder(codec.encode, cache.value)

        def encode(texts: pa.Array) -> list:
            ids, offsets = encoder.encode(texts)
            columns = [np.diff(offsets), build_id_column(ids, offsets, packed)]
            return [*columns, codec.decode(ids, offsets)] if with_decoded else columns

        return encode

    fields = f"n_tokens bigint, token_ids {id_column_type(packed)}" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(docs, "text", fields, init_task)


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace the ``token_ids`` array with ``decoded``. Null and unknown ids are skipped; a null array yields ''."""
    codec = BpeCodec(read_tokenizer(tokenizer_path))

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [
            codec.decode(
                id_lists.flatten().fill_null(-1).to_numpy(),
                sizes_to_offsets(value_lengths(id_lists)),
            )
        ]

    return map_slices(df, "token_ids", "decoded string", lambda: decode)
