"""Binary file format for token shards. Files can be read with NumPy alone and can be memory-mapped.

All numbers are little-endian. The sections are, in order:

- a header with the magic bytes ``PODTOK01``, the rank count and the document count;
- a lookup table from frequency rank to token id, most frequent first, as 32-bit integers;
- an index with each document's id, token count and data size in bytes;
- the Stream VByte-encoded ranks of the documents: all control bytes, then all data bytes.

Each document is padded with rank 0 to a multiple of four tokens so that it can be decoded independently.
"""

from collections.abc import Sequence

import numpy as np

from podium.llm import stream_vbyte
from podium.llm.slices import sizes_to_offsets
from podium.llm.stream_vbyte import GROUP_SIZE

MAGIC = b"PODTOK01"
HEADER = np.dtype([("magic", "S8"), ("n_ranks", "<u8"), ("n_docs", "<u8")])
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)


def encode_documents(ranks: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
    """Encode ``ranks`` into control and data streams, each returned as (bytes, document offsets)."""
    sizes = np.diff(offsets)
    control, data = stream_vbyte.encode(
        np.insert(ranks, np.repeat(offsets[1:], -sizes % GROUP_SIZE), 0)
    )
    control_offsets = _control_offsets(sizes)
    return (control, control_offsets), (
        data,
        sizes_to_offsets(stream_vbyte.DATA_BYTES[control])[control_offsets],
    )


def build_file_sections(
    id_of_rank: np.ndarray, index: np.ndarray, streams: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the file's sections as byte arrays. ``streams`` must list all control buffers, then all data buffers."""
    header = np.array([(MAGIC, len(id_of_rank), len(index))], HEADER)
    return [
        section.view(np.uint8)
        for section in (header, id_of_rank.astype("<u4"), index, *streams)
    ]


class TokenShard:
    """A view over the bytes of a token shard file."""

    def __init__(self, content: bytes | memoryview):
        magic, n_ranks, n_docs = np.frombuffer(content, HEADER, 1).item()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.id_of_rank = np.frombuffer(content, "<u4", n_ranks, HEADER.itemsize)
        self.index = np.frombuffer(
            content, INDEX_DTYPE, n_docs, HEADER.itemsize + self.id_of_rank.nbytes
        )
        self.n_tokens = self.index["n_tokens"].astype(np.int64)
        streams = np.frombuffer(content, np.uint8)[
            HEADER.itemsize + self.id_of_rank.nbytes + self.index.nbytes :
        ]
        self._control_offsets, self._data_offsets = _control_offsets(
            self.n_tokens
        ), sizes_to_offsets(self.index["n_bytes"])
        self._control, self._data = np.split(streams, [self._control_offsets[-1]])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the documents at positions [start, end) into a flat array of token ids."""
        ranks = stream_vbyte.decode(
            self._control[self._control_offsets[start] : self._control_offsets[end]],
            self._data[self._data_offsets[start] : self._data_offsets[end]],
        )
        sizes = self.n_tokens[start:end]
        is_token = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([sizes, -sizes % GROUP_SIZE]).ravel(),
        )
        return self.id_of_rank.take(ranks[is_token])


def _control_offsets(n_tokens: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(-(-n_tokens // GROUP_SIZE))
