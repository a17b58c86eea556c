"""Small synthetic corpora for the tests."""

import random

import numpy as np
import pyarrow.parquet as pq

from podium.llm.tables import SCHEMAS
from tests.support.tables import arrow_table, make_dataframe

_SYLLABLES = (
    "an be chi do er fu ga hi in jo ké lu ma nö ou pa qui re st th un vi wo ñe".split()
)

# Edge cases: blank texts, every kind of whitespace, non-BMP characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "One two\tTHREE",
    "  a  b   c\r\nd \n\n e ",
    "no\u00a0break\u2003em\u2028line\u0085next\u3000 wide \x1c\x00 nul",
    "İstanbul ΟΔΟΣ Straße ǅ \u212a e\u0301 \u0301x 한국어 \u1112\u1161\u11ab",
    "😀 𝒳y 👩\u200d👩\u200d👧 \ufeffmark ½ ² ٣",
    "it's They'RE we'll '' 's",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x x x x x x x x",
]


def generate_prose(seed, n_words, words_per_line=12):
    """Generate deterministic text from random syllables, with each line formatted as a sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(texts):
    return [
        {"doc_id": doc_id, "text": text, "source": f"s{doc_id % 3}"}
        for doc_id, text in enumerate(texts)
    ]


def table(spark, name, rows):
    return make_dataframe(spark, rows, SCHEMAS[name])


def write_corpus(corpus_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with operators' internal columns or could be misinterpreted."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def reference_components(ids, adjacency):
    """Return the minimum id in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()
