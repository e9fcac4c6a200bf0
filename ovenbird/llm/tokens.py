"""Byte-level BPE token ids of whole texts, as little-endian bytes."""

from __future__ import annotations

import base64
import json
from functools import partial

import numpy as np

# How these vocabularies split a text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEncoder:
    """Encodes texts with a rank file (``*.tiktoken``): one base64 token and its id per line.

    With ``vocabulary_path``, the vocabulary's JSON file, the tokens listed there as added, such
    as ``<|endoftext|>``, get their own ids. Without it they are ordinary text, so that a text
    never holds an id that separates texts.
    """

    def __init__(self, ranks_path: str, id_bytes: int = 4, vocabulary_path: str | None = None):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        added = {}
        if vocabulary_path:
            with open(vocabulary_path, encoding="utf-8") as vocabulary:
                added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._ids = partial(encoding.encode, allowed_special="all") if added else encoding.encode_ordinary
        self._dtype = f"<u{id_bytes}"

    def encode(self, text: str) -> bytes:
        ids = self._ids(text)
        return np.fromiter(ids, self._dtype, len(ids)).tobytes()
