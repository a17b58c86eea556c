"""Write a corpus as binary token id files sorted by ``doc_id``, and read them back.

Token ids are replaced with their corpus-wide frequency rank so that most fit in one byte; see ``token_shard``
for the format. Tasks write through PyArrow to any shared filesystem or object store it supports.

Each task attempt writes uniquely named files, and only files from committed attempts are listed in the manifest,
a Parquet table referenced by a marker file that is written last. Readers therefore never see partial output from
lost executors or aborted runs, and no file is ever overwritten.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from podium.llm import token_shard
from podium.llm.chunks import (
    TEXT_SLICE_BYTES,
    ChunkEncoder,
    build_id_column,
    id_column_type,
    make_library_encoding,
    create_worker_cache,
)
from podium.llm.slices import (
    bounded_ranges,
    value_lengths,
    map_slices,
    sizes_to_offsets,
    pack_binary,
    unpack_strings,
)
from podium.llm.tokenizer_file import read_tokenizer
from podium.sources import files
from podium.sources.scratch import materialize, release

_FILE_FIELDS = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, crc32 bigint"
_MANIFEST_MARKER = "_MANIFEST"
_TOKENS_PER_BATCH = 1 << 19


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    file_bytes: int = 1 << 25,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) with ``tokenizers``, write them to ``output_dir`` and return the manifest.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Documents never span
    files, and a file is closed once it reaches ``file_bytes``. Null doc_ids sort first, and ties are broken by a
    hash of the tokens. Raises ``FileExistsError`` if the directory already contains a committed corpus.
    """
    spark = docs.sparkSession
    if files.read_text_file(spark, f"{output_dir}/{_MANIFEST_MARKER}"):
        raise FileExistsError(
            f"{output_dir} already holds token files; write to another folder"
        )
    tokenizer_json = json.dumps(read_tokenizer(tokenizer_path))
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    tokenized = materialize(
        _tokenize_documents(docs, tokenizer_json, end_id, id_dtype), compression="zstd"
    )
    id_of_rank = _ids_by_frequency(tokenized, id_dtype, vocab_size)
    sort_keys = ["doc_id", xxhash64("control", "data")]
    sorted_docs = (
        _encode_by_rank(tokenized, id_dtype, id_of_rank, vocab_size)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    file_metadata = materialize(
        _write_files(
            sorted_docs, files.qualify_path(spark, output_dir), id_of_rank, file_bytes
        )
    )
    release(tokenized)

    manifest_name = f"manifest-{uuid.uuid4().hex}"
    _with_start_offsets(file_metadata).write.parquet(f"{output_dir}/{manifest_name}")
    files.write_text_file(spark, f"{output_dir}/{_MANIFEST_MARKER}", manifest_name)
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per file with its doc_id range, checksum and global token offset ``start``."""
    if not (
        manifest_name := files.read_text_file(spark, f"{input_dir}/{_MANIFEST_MARKER}")
    ):
        raise FileNotFoundError(f"{input_dir} holds no finished token files")
    return spark.read.schema(f"{_FILE_FIELDS}, start bigint").parquet(
        f"{input_dir}/{manifest_name}"
    )


def read_tokens(spark: SparkSession, input_dir: str, packed: bool = False) -> DataFrame:
    """Read token files as (doc_id, start, n_tokens, token_ids), where ``start`` is the global token offset.

    No tokenizer is needed. Token ids are returned as an array or, if ``packed``, as little-endian uint32 bytes.
    A checksum mismatch fails the read.
    """
    manifest = read_manifest(spark, input_dir)
    input_uri = files.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(input_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                content = stream.read()
            if zlib.crc32(content) != entry["crc32"]:
                raise OSError(f"{input_uri}/{entry['file']} is damaged")
            yield from _iter_document_batches(
                token_shard.TokenShard(content), entry["start"], packed
            )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_column_type(packed)}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    worker_cache = create_worker_cache(docs.sparkSession)

    def make_encode_fn() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = ChunkEncoder(
            make_library_encoding(tokenizer_json), worker_cache.value
        )

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encoder.encode(texts)
            return [
                pack_binary(
                    np.insert(ids.astype(id_dtype), offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
            ]

        return encode

    return map_slices(
        docs.select("doc_id", "text"),
        "text",
        "ids binary",
        make_encode_fn,
        slice_size=TEXT_SLICE_BYTES,
    )


def _ids_by_frequency(
    tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the observed token ids by descending frequency, then by id. The result is bounded by ``vocab_size``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = unpack_strings(batch["ids"])[0].view(id_dtype)
            for start in range(0, len(ids), _TOKENS_PER_BATCH):
                counts += np.bincount(
                    ids[start : start + _TOKENS_PER_BATCH], minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _encode_by_rank(
    tokenized: DataFrame, id_dtype: np.dtype, id_of_rank: np.ndarray, vocab_size: int
) -> DataFrame:
    """Encode each document as Stream VByte frequency ranks, the on-disk format, which also minimizes shuffle size."""
    rank_of_id = np.zeros(vocab_size, np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))

    def encode_ranks(values: pa.Array) -> list:
        content, offsets = unpack_strings(values)
        offsets = offsets // id_dtype.itemsize
        control, data = token_shard.encode_documents(
            rank_of_id.take(content.view(id_dtype)), offsets
        )
        return [np.diff(offsets), pack_binary(*control), pack_binary(*data)]

    return map_slices(
        tokenized,
        "ids",
        "n_tokens bigint, control binary, data binary",
        lambda: encode_ranks,
    )


def _write_files(
    sorted_docs: DataFrame, output_uri: str, id_of_rank: np.ndarray, file_bytes: int
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(output_uri)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_idx, file_batches in enumerate(
            _split_batches_by_file(batches, file_bytes)
        ):
            index = np.concatenate([_build_index(batch) for batch in file_batches])
            streams = [
                unpack_strings(batch[stream])[0]
                for stream in ("control", "data")
                for batch in file_batches
            ]
            file_name = f"tokens-{partition_id:07}-{file_idx:05}-{uuid.uuid4().hex}.bin"
            checksum = 0
            with fs.open_output_stream(f"{path}/{file_name}") as output:
                for section in token_shard.build_file_sections(
                    id_of_rank, index, streams
                ):
                    output.write(section)
                    checksum = zlib.crc32(section, checksum)
            n_tokens = int(index["n_tokens"].sum())
            metadata = {
                "first_doc_id": file_batches[0]["doc_id"][0].as_py(),
                "last_doc_id": file_batches[-1]["doc_id"][-1].as_py(),
                "n_docs": len(index),
                "n_tokens": n_tokens,
                "crc32": checksum,
                "task": partition_id,
                "start_in_task": token_offset,
            }
            yield pa.record_batch(
                {"file": [file_name]}
                | {
                    key: pa.array([value], pa.int64())
                    for key, value in metadata.items()
                }
            )
            token_offset += n_tokens

    return sorted_docs.mapInArrow(
        write_partition, f"{_FILE_FIELDS}, task bigint, start_in_task bigint"
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    file_batches, remaining_bytes = [], file_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                value_lengths(batch["control"])
                + value_lengths(batch["data"])
                + token_shard.INDEX_DTYPE.itemsize
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            file_batches.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield file_batches
                file_batches, remaining_bytes = [], file_bytes
    if file_batches:
        yield file_batches


def _build_index(batch: pa.RecordBatch) -> np.ndarray:
    doc_ids = batch["doc_id"]
    columns = [
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        batch["n_tokens"],
        value_lengths(batch["data"]),
    ]
    return np.asarray(
        np.rec.fromarrays(
            [np.asarray(column) for column in columns], dtype=token_shard.INDEX_DTYPE
        )
    )


def _with_start_offsets(file_metadata: DataFrame) -> DataFrame:
    """Convert task-local token offsets to global offsets. The running total only needs one row per task."""
    total = col("total")
    tasks = file_metadata.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    tasks = tasks.select(
        "task", (F.sum(total).over(Window.orderBy("task")) - total).alias("start")
    )
    with_offsets = file_metadata.join(tasks, "task").withColumn(
        "start", col("start") + col("start_in_task")
    )
    return with_offsets.drop("task", "start_in_task")


def _iter_document_batches(
    shard: token_shard.TokenShard, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    offsets = sizes_to_offsets(shard.n_tokens)
    for start, end in bounded_ranges(shard.n_tokens, _TOKENS_PER_BATCH):
        index = shard.index[start:end]
        yield pa.record_batch(
            {
                "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                "start": base_offset + offsets[start:end],
                "n_tokens": shard.n_tokens[start:end],
                "token_ids": build_id_column(
                    shard.ids(start, end),
                    offsets[start : end + 1] - offsets[start],
                    packed,
                ),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
