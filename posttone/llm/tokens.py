"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

# How this vocabulary splits text before merging bytes; part of its definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    """Path of the rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer, loaded once in each Python worker.

    A special token's name in a text stands for that token.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(texts: pa.Array, ranks_path: str, end_id: int) -> list[np.ndarray]:
    """Each text's ids (null: none), then ``end_id``."""
    encode = encoding(ranks_path).encode
    return [np.array([*encode(text or "", allowed_special="all"), end_id], np.uint32) for text in texts.to_pylist()]
