import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, write_corpus
from tests.support.tables import read_dicts


@pytest.fixture(scope="session")
def texts(small_dir):
    """Return the sample texts, the edge cases, a very long text and a very long word."""
    sample_texts = [row["text"] for row in read_dicts(small_dir, "documents")]
    return [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        generate_prose("long", 70_000),
        "".join(generate_prose("word", 4_000, 4_000).split()),
    ]


@pytest.fixture(scope="session")
def texts_dir(spark, texts, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("texts")
    return write_corpus(
        corpus_dir, documents=documents(texts), labels=read_dicts(small_dir, "labels")
    )


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
