"""Byte-level BPE encoding and decoding by a segment tree over byte positions.

A rank file lists byte strings in the order in which BPE makes them. A text is
split by a pattern, and each match is encoded alone: of all neighbouring tokens the
pair whose joint bytes rank lowest is merged, the leftmost first among equals, until
no pair has a rank. The tree holds a pair's rank at the position of its first byte,
so the next pair is at its root, and a merge updates three positions. A match of n
bytes thus takes n log n steps, also where it is one run of a million spaces.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.llm.byte_bpe import PATTERN

#: Matches whose ids a worker remembers, and matches that are looked up at a time.
REMEMBERED, MATCHES_AT_ONCE = 800_000, 1 << 18
#: Longest match, in bytes, that is merged together with others, and how many are at a time: their trees fit a processor's cache.
SHORT_PIECE, PIECES_AT_ONCE = 64, 1 << 12
#: From this length on the matches of a text are found one by one, not listed.
LONG_TEXT = 1 << 20
#: From this length on positions are kept in compact arrays, which are slower.
LONG_PIECE = 1 << 12
NO_PAIR = (1 << 63) - 1
#: Stands for the end of a text among its ids.
END = -1


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern."""
    rank_of = ranks.get
    whole = rank_of(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    numbers = list if n < LONG_PIECE else lambda values: array("q", values)
    # A token is known by its first byte; end[i] is where it stops, before[i] where its left neighbour starts.
    end, before = numbers(range(1, n + 1)), numbers(range(-1, n - 1))
    tree = numbers([NO_PAIR]) * (2 * leaves)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] != NO_PAIR:
        start = tree[1] & 0xFFFFFFFF
        gone = end[start]
        stop = end[start] = end[gone]
        if stop < n:
            before[stop] = start
        for at in (gone, start, before[start]):
            if at < 0:
                break
            value, middle = NO_PAIR, end[at]
            if at != gone and middle < n:
                rank = rank_of(piece[at : end[middle]])
                if rank is not None:
                    value = rank << 32 | at
            node = leaves + at
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """Rank of two neighbouring tokens' joint bytes, for whole arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], NO_PAIR), np.append(np.fromiter(found.values(), np.int64, len(found))[order], 0)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.of_bytes = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])

    def find(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Tree entries of pairs at ``start``; a token of -1 has no pair."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at] << 32 | start, NO_PAIR)


def merge_short_pieces(raw: np.ndarray, lengths: np.ndarray, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many matches, and how many each has: as ``merge_pairs``, with one tree per match and a merge in each per pass.

    ``raw`` has a row of bytes per match, as many as a power of two; those from its length on don't count.
    """
    width = raw.shape[1]
    # Positions count through all matches; each has two spare ones behind it, which hold no token.
    span = width + 2
    token = np.full((len(raw), span), -1, np.int64)
    token[:, :width] = np.where(np.arange(width) < lengths[:, None], pairs.bytes[raw], -1)
    token = token.ravel()
    place = np.arange(len(token))
    end, before = np.minimum(place + 1, len(token) - 1), np.maximum(place - 1, 0)

    tree = np.full((len(raw), 2 * width), NO_PAIR, np.int64)
    column = np.arange(width - 1)
    rank = pairs.of_bytes[raw[:, :-1].astype(np.int64) << 8 | raw[:, 1:]]
    tree[:, width:-1] = np.where((rank >= 0) & (column + 1 < lengths[:, None]), rank << 32 | column, NO_PAIR)
    for node in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
    tree = tree.ravel()
    rows = np.arange(len(raw))
    while True:
        best = tree[rows * 2 * width + 1]
        rows, best = rows[best != NO_PAIR], best[best != NO_PAIR]
        if not len(rows):
            break
        column = best & 0xFFFFFFFF
        left = rows * span + column
        gone = end[left]
        after = end[gone]
        token[left], token[gone] = best >> 32, -1
        end[left], before[after] = after, left
        earlier = before[left]
        first = column == 0
        values = np.concatenate([
            np.full(len(rows), NO_PAIR),
            pairs.find(token[left], token[after], column),
            np.where(first, NO_PAIR, pairs.find(token[earlier], token[left], earlier - rows * span)),
        ])
        # A first token has no left neighbour: the spare leaf beside it is not touched.
        node = width + np.concatenate([gone, left, np.where(first, gone, earlier)]) - np.tile(rows * span, 3)
        base = np.tile(rows * 2 * width, 3)
        tree[base + node] = values
        for _ in range(width.bit_length() - 1):
            node >>= 1
            children = base + 2 * node
            tree[base + node] = np.minimum(tree[children], tree[children + 1])
    live = token >= 0
    return token[live], live.reshape(-1, span).sum(axis=1)


class BytePairs:
    """A vocabulary of ranked byte strings, one ``<base64> <rank>`` per line.

    The content of the file is passed, not its path, so that executors need no copy.
    """

    def __init__(self, content: bytes, pattern: str = PATTERN) -> None:
        self.content, self.pattern = content, pattern

    @classmethod
    def read(cls, path: str, pattern: str = PATTERN) -> BytePairs:
        with open(path, "rb") as f:
            return cls(f.read(), pattern)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts without special tokens, one after the other, and where each text's begin."""
        vocabulary = _vocabulary(self.content, self.pattern)
        matches = chain.from_iterable(chain(vocabulary.matches(text), (None,)) for text in texts)
        parts = [np.empty(0, np.int32)]
        for match in matches:
            parts.append(vocabulary.look_up(chain((match,), islice(matches, MATCHES_AT_ONCE))))
        found = np.concatenate(parts)
        ends = np.flatnonzero(found == END)
        return found[found != END], np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ids; ids in the middle of a character give parts of it."""
        return self.decode_all(pa.array(ids), np.array([0, len(ids)]))[0].as_py()

    def decode_all(self, ids: pa.Array, bounds: np.ndarray) -> pa.Array:
        """The bytes of the ids between each two neighbouring bounds."""
        tokens = _vocabulary(self.content, self.pattern).tokens.take(ids)
        if tokens.null_count:
            raise ValueError("the vocabulary lacks some of the ids")
        _, ends, data = tokens.buffers()
        ends = np.frombuffer(ends, np.int64, len(tokens) + 1)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends[bounds]), data])


class _Vocabulary:
    def __init__(self, content: bytes, pattern: str) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes, so some texts have no ids")
        self.tokens = pa.array(map({rank: token for token, rank in self.ranks.items()}.get, range(max(self.ranks.values()) + 1)), pa.large_binary())
        self.pairs, self.split = PairRanks(self.ranks), regex.compile(pattern)
        # Matches that are a token as a whole are known from the start, and that None ends a text.
        texts = {token.decode(errors="replace"): rank for token, rank in self.ranks.items()}
        whole = {None: END} | {text: rank for text, rank in texts.items() if self.ranks.get(text.encode()) == rank}
        self.first_ids, self.first = np.fromiter(whole.values(), np.int32, len(whole)), dict(zip(whole, count()))
        self._forget()

    def matches(self, text: str) -> Iterable[str]:
        if len(text) < LONG_TEXT and not self.split.groups:
            return self.split.findall(text, concurrent=False)
        return map(regex.Match.group, self.split.finditer(text, concurrent=False))

    def _forget(self) -> None:
        """Numbers matches as they come, anew; ``starts`` and ``counts`` say where in ``ids`` those of each are."""
        self.known: defaultdict[str | None, int] = defaultdict(count(len(self.first)).__next__, self.first)
        self.ids, self.starts, self.counts = self.first_ids, np.arange(len(self.first)), np.ones(len(self.first), np.int64)

    def look_up(self, matches: Iterable[str | None]) -> np.ndarray:
        """The ids of matches, one after the other."""
        if len(self.known) > REMEMBERED:
            self._forget()
        which = np.fromiter(map(self.known.__getitem__, matches), np.int64)
        if new := len(self.known) - len(self.starts):
            self._learn(list(islice(reversed(self.known), new))[::-1])
        counts = self.counts[which]
        shift = self.starts[which] - np.cumsum(counts) + counts
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())]

    def _learn(self, new: list[str]) -> None:
        """Encode the matches numbered last."""
        pieces = pa.array(new, pa.large_binary())
        bounds, raw = np.frombuffer(pieces.buffers()[1], np.int64, len(new) + 1), np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        lengths = np.diff(bounds)
        starts, counts = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        ids, size = [self.ids], len(self.ids)

        def add(which: np.ndarray, found: np.ndarray, of_each: np.ndarray) -> None:
            nonlocal size
            starts[which], counts[which] = size + np.cumsum(of_each) - of_each, of_each
            ids.append(found.astype(np.int32))
            size += len(found)

        shorter, width = 0, 8
        while width <= SHORT_PIECE:
            group = np.flatnonzero((lengths > shorter) & (lengths <= width))
            for at in range(0, len(group), PIECES_AT_ONCE):
                some = group[at : at + PIECES_AT_ONCE]
                places = np.minimum(bounds[some][:, None] + np.arange(width), len(raw) - 1)
                add(some, *merge_short_pieces(raw[places], lengths[some], self.pairs))
            shorter, width = width, 2 * width
        for i in np.flatnonzero(lengths > SHORT_PIECE):
            found = np.array(merge_pairs(pieces[i].as_py(), self.ranks))
            add(np.array([i]), found, np.array([len(found)]))
        self.ids, self.starts, self.counts = np.concatenate(ids), np.append(self.starts, starts), np.append(self.counts, counts)


@lru_cache(maxsize=2)
def _vocabulary(content: bytes, pattern: str) -> _Vocabulary:
    return _Vocabulary(content, pattern)


def encoded(pairs: BytePairs, text: str | Column = "text") -> Column:
    """Ids of whole texts; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        ids, bounds = pairs.encode(text.as_py() or "" for text in column)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))

    return encode(text)


def decoded(pairs: BytePairs, ids: str | Column = "ids") -> Column:
    """Bytes of arrays of ids; a null array has none."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return pairs.decode_all(column.flatten(), np.concatenate([[0], np.cumsum(sizes)])).cast(pa.binary())

    return decode(ids)


def encode_documents(documents: DataFrame, pairs: BytePairs) -> DataFrame:
    """Ids of every document (doc_id, text), and the bytes they stand for: doc_id, ``ids``, ``decoded``.

    A null text counts as empty. Rows are independent, so repeated ids, an empty table
    and further columns change nothing.
    """
    found = documents.select("doc_id", encoded(pairs).alias("ids"))
    return found.select("doc_id", "ids", decoded(pairs).alias("decoded"))


def encoding_digests(encoded_documents: DataFrame) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded bytes."""
    return encoded_documents.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
