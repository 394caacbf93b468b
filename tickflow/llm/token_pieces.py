"""Byte-level BPE of whole texts.

Tokens added to a vocabulary, such as an end-of-text mark, stand for their literal text and are
never split.
"""

from __future__ import annotations

import base64
import json
import re
from pathlib import Path

import numpy as np
import tiktoken

#: The split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The white space of ``\\s`` in the pattern, in runs too long for the pattern's matcher.
LONG_SPACE = re.compile("([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{9999,}(?=[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|\\Z))")

_encoders: dict[int, BytePairs] = {}


class BytePairs:
    """Encodes whole texts with the ranks of a ``.tiktoken`` vocabulary and the tokens added to it."""

    def __init__(self, vocabulary: bytes, added: dict[str, int]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.added = added
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None
        self.sizes = np.zeros(self.bpe.max_token_value + 1, np.int64)  # bytes of each token
        for token, rank in [*ranks.items(), *((mark.encode(), rank) for mark, rank in added.items())]:
            self.sizes[rank] = len(token)

    @classmethod
    def of(cls, vocabulary: bytes, added: dict[str, int]) -> BytePairs:
        """One encoder per worker process and vocabulary."""
        key = hash((vocabulary, *added.items()))
        if key not in _encoders:
            _encoders[key] = cls(vocabulary, added)
        return _encoders[key]

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.bpe.encode_to_numpy(text, allowed_special=set(self.added), disallowed_special=())
        except ValueError:  # the matcher gives up on white space of about a million characters
            found = [np.zeros(0, np.uint32)]
            for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
                if k % 2:
                    found.append(np.array([self.added[part]], np.uint32))
                    continue
                for j, run in enumerate(LONG_SPACE.split(part)):
                    found.append(np.array(self.bpe._encode_single_piece(run) if j % 2 else self.bpe.encode_ordinary(run), np.uint32))
            return np.concatenate(found)


def added_tokens(vocabulary_file: str) -> dict[str, int]:
    """Ids of the tokens that the ``.json`` file beside a ``.tiktoken`` vocabulary adds to it; none without such a file."""
    described = Path(vocabulary_file).with_suffix(".json")
    tokens = json.loads(described.read_text("utf-8")).get("added_tokens") or [] if described.exists() else []
    for token in tokens:
        if re.search(r"\s", token["content"]) or token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"Added token {token['content']!r} depends on the white space or words around it")
    return {token["content"]: token["id"] for token in tokens}

