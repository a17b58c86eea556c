"""Per-document word, character and repetition counts, vectorized over a slice of documents."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from podium.llm.slices import value_lengths, unpack_strings

REPEAT_WINDOW = 3
# The distinct-word ratio drops as texts get longer, so it is computed over segments of this many words.
STRETCH = 100

# Maps each character statistic to the UTF-8 lead bytes of the characters it counts.
_CHARACTER_CLASSES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_punctuation": set(string.punctuation.encode()),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
}
STATS = (
    "n_words",
    "n_fresh_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``STATS`` for each text. Words are split on ASCII whitespace and blank lines are ignored.

    ``n_fresh_words`` counts first occurrences within a segment, ``n_doubled_words`` words equal to the previous one,
    ``n_repeat_words`` words in a trigram that repeats in the text, and ``n_dup_lines`` duplicates of an earlier line.
    Words are compared by value rather than by hash, so all counts are exact.
    """
    texts = texts.fill_null("")
    return _count_words(texts) | _count_lines(texts) | _count_characters(texts)


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    row_ids, word_codes = _factorize_pieces(pc.ascii_split_whitespace(texts))
    starts = np.flatnonzero(
        row_ids[: 1 - REPEAT_WINDOW] == row_ids[REPEAT_WINDOW - 1 :]
    )
    ngrams = _build_composite_key(
        row_ids[starts],
        *(word_codes[starts + offset] for offset in range(REPEAT_WINDOW))
    )
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    in_repeated_ngram[
        starts[ngrams.duplicated(keep=False), None] + np.arange(REPEAT_WINDOW)
    ] = True
    positions = (
        np.arange(len(word_codes))
        - np.searchsorted(row_ids, np.arange(len(texts)))[row_ids]
    )
    segment_ids = np.cumsum(positions % STRETCH == 0)
    rows_by_stat = {
        "n_words": row_ids,
        "n_fresh_words": row_ids[
            ~_build_composite_key(segment_ids, word_codes).duplicated()
        ],
        "n_doubled_words": row_ids[
            (word_codes == np.roll(word_codes, 1)) & (positions > 0)
        ],
        "n_repeat_words": row_ids[in_repeated_ngram],
    }
    return {
        name: np.bincount(rows, minlength=len(texts))
        for name, rows in rows_by_stat.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    row_ids, line_codes = _factorize_pieces(pc.split_pattern(texts, "\n"))
    rows_by_stat = {
        "n_lines": row_ids,
        "n_dup_lines": row_ids[_build_composite_key(row_ids, line_codes).duplicated()],
    }
    return {
        name: np.bincount(rows, minlength=len(texts))
        for name, rows in rows_by_stat.items()
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = unpack_strings(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(content, offsets[1:-1])]
    )
    return {
        name: byte_counts[:, sorted(lead_bytes)].sum(axis=1)
        for name, lead_bytes in _CHARACTER_CLASSES.items()
    }


def _factorize_pieces(split_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and dictionary code of each non-blank substring. Equal substrings share a code."""
    encoded = split_texts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_non_blank = (value_lengths(pc.ascii_trim_whitespace(encoded.dictionary)) > 0)[
        codes
    ]
    return (
        np.repeat(np.arange(len(split_texts)), value_lengths(split_texts))[
            is_non_blank
        ],
        codes[is_non_blank],
    )


def _build_composite_key(key: np.ndarray, *columns: np.ndarray) -> pd.Index:
    """Combine the columns into one collision-free integer key per row."""
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = pd.factorize(key)[0]
        key = key * radix + column
    return pd.Index(key)
