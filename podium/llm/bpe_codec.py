"""Encode text chunks to BPE token ids and decode ids to text, matching the ``tokenizers`` library."""

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from podium.llm.merges import END, MergeTable
from podium.llm.slices import sizes_to_offsets

# Byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
_DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
)

# These characters have the same category, case and normal form in every Unicode version.
_LATIN = re.compile(r"[\t-\r -~\xa1-\u017f]*")

# Sentinel bytes that never occur in UTF-8: a word terminator and a placeholder for a special token.
_WORD_END, _SPECIAL = b"\xff", b"\xfe"


class BpeCodec:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Other tokenizer types raise ``ValueError``."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        specials_by_length = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.merges = MergeTable(merges, max(id_to_token) + 1)
        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ][: _SPECIAL[0]]
        symbols = [
            [vocabulary[char + ending] for char in alphabet] for ending in ("", suffix)
        ]
        self._symbols = np.array([[*byte_to_id, END, END] for byte_to_id in symbols])

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _as_bytes if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ],
            pa.large_binary(),
        )

        patterns = [
            step["pattern"]["Regex"]
            for step in _get_component_steps(config["pre_tokenizer"])
            if step["type"] == "Split"
        ]
        self._split = regex.compile(patterns[0] if patterns else _DEFAULT_SPLIT_PATTERN)
        self._lowers = {"type": "Lowercase"} in _get_component_steps(
            config["normalizer"]
        )
        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        self._without_model = json.dumps(config | empty_model)

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all chunks, and each chunk's offsets into it."""
        chunk_bytes = [_WORD_END.join([*self._words(chunk), b""]) for chunk in chunks]
        content = np.frombuffer(b"".join(chunk_bytes), np.uint8)
        is_word_end = np.roll(content, -1) == _WORD_END[0]
        tokens = self.merges.encode(self._symbols[is_word_end.astype(np.intp), content])
        if (is_special := content == _SPECIAL[0]).any():
            special_tokens = chain.from_iterable(map(self._specials.findall, chunks))
            tokens[is_special] = [self._special_ids[token] for token in special_tokens]
        starts = np.flatnonzero(tokens != END)
        return tokens[starts], np.searchsorted(
            starts, sizes_to_offsets(np.fromiter(map(len, chunk_bytes), np.int64))
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each range of ids to text. If the tokenizer file has no decoder, join the tokens with spaces.

        Special tokens are kept and out-of-vocabulary ids are skipped.
        """
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.large_string(),
            )
        return joined.view(pa.large_string())

    def _words(self, chunk: str) -> list[bytes]:
        if self._specials.search(chunk):
            parts = self._specials.split(chunk)
            return [
                word
                for part in parts
                for word in (
                    [_SPECIAL] if part in self._special_ids else self._words(part)
                )
            ]
        if _LATIN.fullmatch(chunk):
            return list(
                map(
                    str.encode,
                    self._split.findall(chunk.lower() if self._lowers else chunk),
                )
            )
        # Fall back to the library for non-Latin text, so that its own Unicode tables apply.
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        normalized = normalizer.normalize_str(chunk) if normalizer else chunk
        return [
            _as_bytes(word) for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._without_model)


def _as_bytes(token: str) -> bytes:
    if all(ord(char) in _CODE_POINT_TO_BYTE for char in token):
        return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    return token.encode()


def _get_component_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _check_supported(config: dict) -> None:
    model = config["model"]
    *split_steps, last_step = _get_component_steps(config["pre_tokenizer"]) or [{}]
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    keeps_matches = [
        (step["type"], step.get("behavior"), step.get("invert"))
        == ("Split", "Removed", True)
        for step in split_steps
    ]
    if keeps_matches == [True] and " " not in "".join(
        regex.findall(split_steps[0]["pattern"]["Regex"], " a 1 .  ")
    ):
        allowed_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in allowed_normalizers
            for step in _get_component_steps(config["normalizer"])
        ),
        "pre_tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and keeps_matches == ([] if last_step.get("use_regex", True) else [True]),
        "added_tokens": not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"this kind of {' and '.join(unsupported)} is not supported")
