"""Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from podium.llm.chunks import ChunkEncoder, make_library_encoding

DEFAULT_FILE = "word_bpe_49k.json"

# Limit the file size because the tokenizer definition is sent to every executor.
MAX_FILE_BYTES = 64 << 20

_PROBE_TEXT = "It's  one.\nTwo:\r\n\n\t3 4, ok ;  \n"


def read_tokenizer(path: str | None = None) -> dict:
    """The definition at ``path`` on this machine, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Its truncation and padding are switched off. A tokenizer is refused if its tokens may reach from a word into
    the white space or punctuation after it, because texts are encoded in chunks that end there.
    """
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} has more than {MAX_FILE_BYTES} bytes")
    definition = json.loads(file.read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }

    tokenizer_json = json.dumps(definition)
    probe_text = _PROBE_TEXT + " ".join(
        token["content"] for token in definition["added_tokens"]
    )
    chunked_ids, _ = ChunkEncoder(make_library_encoding(tokenizer_json)).encode(
        pa.array([probe_text])
    )
    if (
        chunked_ids.tolist()
        != Tokenizer.from_str(tokenizer_json)
        .encode(probe_text, add_special_tokens=False)
        .ids
    ):
        raise ValueError(
            f"{file} has tokens that depend on the white space or punctuation after a word"
        )
    return definition
