"""Byte-level BPE encoding of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's own tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in ``folder`` (TOKENIZER_DIR if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encoded(column: pa.Array, path: str) -> Iterator[np.ndarray]:
    """Token ids (uint32) of each text; NULL counts as empty."""
    encode = encoding(path).encode_to_numpy
    for text in column:
        yield encode(text.as_py() or "", allowed_special="all")
