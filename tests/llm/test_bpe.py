import json
import os
import random
import struct
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podium.llm import chunks, jobs
from podium.llm.bpe import decode_ids, encode_texts
from podium.llm.bpe_codec import BpeCodec
from podium.llm.chunks import ChunkEncoder
from podium.llm.merges import END, MergeTable
from podium.llm.tokenizer_file import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, make_dataframe

TEXT_FRAGMENTS = [
    *"ab é'’—.1 \n\t\u00a0\u2003\u0301İΣ",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "  ",
    "\0",
    "!",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    tokenizer = Tokenizer.from_file(path)
    return (
        BpeCodec(read_tokenizer(path)),
        chunks.make_library_encoding(tokenizer.to_str()),
        tokenizer,
    )


def assert_matches_library(codec, library_encode, tokenizer, texts):
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

    for encode_fn in (library_encode, codec.encode):
        ids, offsets = ChunkEncoder(encode_fn).encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected_ids
    expected_texts = [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert codec.decode(ids, offsets).to_pylist() == expected_texts


def reference_bpe_merge(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], merges[rank][2], *word[index + 2 :]]
    return list(word)


def test_edge_cases_and_all_latin_characters_match_library(codec_and_library):
    latin_texts = [
        f"a{chr(code)}b {chr(code)}{chr(code)} 1{chr(code)}." for code in range(0x250)
    ]

    assert_matches_library(
        *codec_and_library,
        [
            *EDGE_CASE_TEXTS,
            *latin_texts,
            "a" * 1000,
            "=-" * 500,
            generate_prose(1, 2000),
        ],
    )
    assert_matches_library(*codec_and_library, [None, ""])
    assert_matches_library(*codec_and_library, [" "])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_library(codec_and_library, texts):
    assert_matches_library(*codec_and_library, texts)


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_detects_and_corrects_exactly_the_invalid_proposals(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 12:
        merges.setdefault(
            tuple(rng.randrange(2 + len(merges)) for _ in "lr"), 2 + len(merges)
        )
    merges = [(*pair, token) for pair, token in merges.items()]
    words = [word for length in range(1, 9) for word in product((0, 1), repeat=length)]
    words += [rng.choices((0, 1), k=200) for _ in range(3)]
    symbols = np.array([symbol for word in words for symbol in (*word, END)])
    word_ids = np.repeat(np.arange(len(words)), [len(word) + 1 for word in words])
    expected = [reference_bpe_merge(word, merges) for word in words]

    def group_by_word(tokens):
        return [
            tokens[(word_ids == word_id) & (tokens != END)].tolist()
            for word_id in range(len(words))
        ]

    merge_table = MergeTable(merges, 14)
    proposed = merge_table.propose(symbols)
    invalid_word_ids = {
        word_id
        for word_id, tokens in enumerate(group_by_word(proposed))
        if tokens != expected[word_id]
    }
    assert set(word_ids[merge_table.refute(proposed, word_ids)]) == invalid_word_ids
    assert group_by_word(merge_table.encode(symbols)) == expected


def test_cache_eviction_does_not_change_token_ids(word_tokenizer, monkeypatch):
    monkeypatch.setattr(chunks, "_MEMORY_BYTES", 1000)
    encoder = ChunkEncoder(chunks.make_library_encoding(word_tokenizer.to_str()))

    for text in (generate_prose(1, 50), generate_prose(2, 50), generate_prose(1, 50)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == word_tokenizer.encode(text).ids
        )


def test_worker_cache_exceeds_limit_by_at_most_one_slice(spark, word_tokenizer):
    cache = chunks.create_worker_cache(spark, max_bytes=2000).value
    encoder = ChunkEncoder(chunks.make_library_encoding(word_tokenizer.to_str()), cache)

    for i in range(200):
        text = f"the word{i}"
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == word_tokenizer.encode(text).ids
        )
        assert b"the" in cache.ids and len(cache.ids) < 20


def test_rejects_unsupported_tokenizers(tmp_path):
    definition = read_tokenizer()
    with pytest.raises(ValueError, match="normalizer"):
        BpeCodec(definition | {"normalizer": {"type": "NFKC"}})
    with pytest.raises(ValueError, match="ranks after"):
        MergeTable([(2, 0, 3), (0, 1, 2)], 4)

    (tmp_path / "unsplit.json").write_text(
        json.dumps(definition | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(str(tmp_path / "unsplit.json"))


def test_round_trip_job_digests_match_library(spark, texts, texts_dir, word_tokenizer):
    expected = []
    for doc_id, text in enumerate(texts):
        ids = word_tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            word_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )

    assert_same_rows(jobs.bpe_round_trip(spark, texts_dir), expected)


def test_byte_level_round_trip_handles_duplicate_rows_and_conflicting_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "token_ids",
        "decoded",
    )

    decoded = decode_ids(encode_texts(docs, path), path)

    assert_same_rows(
        decoded.select("doc_id", "decoded"),
        [(None, text or "") for text in EDGE_CASE_TEXTS * 2],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_dataframe(
        spark, [(None,), ([],), ([0, None, -5, 1, 10**6],)], "token_ids array<int>"
    )

    assert_same_rows(decode_ids(df), [("",), ("",), ('! "',)])
