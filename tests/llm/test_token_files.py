import struct
import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from podium.llm import jobs, stream_vbyte
from podium.llm.token_files import read_tokens, write_tokens
from podium.llm.token_shard import TokenShard
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support.tables import assert_same_rows

END_ID = 70_000
ROWS = [
    (None, "no id"),
    (-7, None),
    (5, "twice"),
    (5, "twice"),
    *((10 * n, generate_prose(n, 30 + n)) for n in range(1, 60)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    docs = with_conflicting_columns(
        table(spark, "documents", ROWS[::-1]), "ids", "data", "start"
    ).repartition(3)
    write_tokens(docs, str(output_dir), end_id=END_ID, file_bytes=1000)
    return output_dir


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))

    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trips_uint32_values(groups):
    values = list(chain.from_iterable(groups))

    assert (
        stream_vbyte.decode(*stream_vbyte.encode(np.array(values, np.uint32))).tolist()
        == values
    )


def test_job_offsets_and_checksums_match_reference_tokenizer(
    spark, texts, texts_dir, word_tokenizer
):
    token_ids = [
        [*word_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (
            doc_id,
            offset,
            len(doc_tokens),
            zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens)),
        )
        for doc_id, (offset, doc_tokens) in enumerate(zip(offsets, token_ids))
    ]

    assert_same_rows(jobs.token_export(spark, texts_dir), expected)


def test_shards_store_documents_in_order_and_rank_token_ids_by_frequency(
    spark, folder, word_tokenizer
):
    token_ids = [[*word_tokenizer.encode(text or "").ids, END_ID] for _, text in ROWS]
    counts = Counter(chain.from_iterable(token_ids))
    shards = [TokenShard(file.read_bytes()) for file in sorted(folder.glob("*.bin"))]

    assert len(shards) > 5
    assert [
        token for shard in shards for token in shard.ids(0, len(shard.index))
    ] == list(chain.from_iterable(token_ids))
    assert shards[0].id_of_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    expected = zip(
        (doc_id for doc_id, _ in ROWS),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        token_ids,
    )
    actual = read_tokens(spark, str(folder)).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == list(expected)


def test_rejects_overwriting_complete_corpus_and_reading_incomplete_corpus(
    spark, folder, tmp_path
):
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, "documents", ROWS), str(folder))
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))


def test_reader_ignores_files_from_failed_attempts_and_detects_corruption(
    spark, tmp_path
):
    # These files are synthetic and deliberately corrupted.
    orphan_file = tmp_path / "tokens-0000000-00000-lost.bin"
    orphan_file.write_bytes(b"PODTOK01 cut off")
    shard_file = (
        tmp_path
        / write_tokens(table(spark, "documents", [(1, "a b")]), str(tmp_path))
        .first()
        .file
    )
    assert read_tokens(spark, str(tmp_path)).count() == 1

    shard_file.write_bytes(shard_file.read_bytes()[:-1] + b"\x07")
    with pytest.raises(Exception, match="is damaged"):
        read_tokens(spark, str(tmp_path)).collect()
