"""Fast encoding with the byte-level BPE of a tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How byte-level BPE splits a text before merging, and the bytes that its vocabulary files write as themselves.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Runs of white space from this length on are encoded by themselves: the library's matcher gives up on very long ones.
LONG_SPACE = 100_000
#: Takes a text as a single match.
WHOLE = "(?s).+"
SPACES = regex.compile(rf"\s{{{LONG_SPACE},}}")


def _bytes_by_character() -> dict[str, int]:
    """Other bytes are written as the characters from U+0100 on, in order."""
    rest = [b for b in range(256) if b not in set(PRINTED)]
    return {chr(b): b for b in PRINTED} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes as the tokenizer file describes, without adding special tokens.

    The content of the file is passed, not its path, so that executors need no copy.
    Only files whose ids follow the order of the merges are accepted.
    """

    def __init__(self, content: str) -> None:
        self.content = content

    @classmethod
    def read(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    def encode(self, text: str) -> np.ndarray:
        split = _encoding(self.content, PATTERN)
        parts, at = [], 0
        for run in SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
            # A last white space belongs to what follows, unless that is a special token or nothing.
            end = run.end() - (run.end() < len(text) and not text.startswith(tuple(split.special_tokens_set), run.end()))
            joined = _encoding(self.content, WHOLE)
            parts += [_ids(split, text[at : run.start()]), _ids(joined, text[run.start() : end])]
            at = end
        return np.concatenate([*parts, _ids(split, text[at:])]) if parts else _ids(split, text)


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


@lru_cache(maxsize=2)
def _encoding(content: str, pattern: str) -> tiktoken.Encoding:
    given = json.loads(content)
    split, model = given.get("pre_tokenizer") or {}, given["model"]
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in given.get("added_tokens", [])}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or given.get("normalizer") or merged != sorted(merged):
        raise ValueError("the file doesn't hold a plain byte-level BPE with ids in merge order")
    as_byte = _bytes_by_character()
    ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
