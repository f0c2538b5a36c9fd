"""SentencePiece encoding and decoding by a shared-prefix Viterbi search.

Pieces never span the start of a marked word, so a text is encoded word by word, and
each distinct word once per batch. The distinct words are sorted, which is the order of
a depth-first walk through their trie: going from one word to the next keeps the forward
states of their common prefix and computes only what follows it.

For unigram models the forward state of a prefix is its best score. For BPE models it is
the last piece of the prefix's own encoding: a piece may follow another exactly if
merging the two side by side leaves both as they are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pathlens.llm.tokens import portions, raw_texts

MARK = "▁"
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Encoded words and judged pairs that a worker remembers, at most.
REMEMBERED = 500_000

#: Text of a node in a merge tree, and when it forms: the later, the lower.
Node = tuple[str, float]


@dataclass
class Pieces:
    """A SentencePiece vocabulary with identity normalisation and byte fallback."""

    scores: dict[str, tuple[float, int]]
    by_id: list[str | int | None]  # a piece, a byte, or nothing for control pieces
    bytes_from: int
    merges: bool
    dummy_prefix: bool
    longest: int
    #: Score of a character without a piece in unigram models.
    unknown: float
    _known: dict[str, list[int]] = field(default_factory=dict)
    _pairs: dict[tuple[str, str], bool] = field(default_factory=dict)
    _trees: dict[str, tuple[list[Node], list[Node]] | None] = field(default_factory=dict)
    _bytes: pa.Array | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_pairs": {}, "_trees": {}, "_bytes": None}

    def _edges(self, piece: str) -> tuple[list[Node], list[Node]] | None:
        """Nodes along the left and the right edge of the piece's merge tree, from the character up.

        Neighbours whose piece scores best are joined first, the leftmost of equal ones.
        A node has the lowest score of the joins that it waits for. Nothing is returned
        if the joins don't lead to the piece.
        """
        if piece not in self._trees:
            parts = [([(c, inf)], [(c, inf)]) for c in piece]
            while len(parts) > 1:
                joined = [self.scores.get(a[0][-1][0] + b[0][-1][0], (-inf, 0))[0] for a, b in zip(parts, parts[1:])]
                score = max(joined)
                if score == -inf:
                    break
                at = joined.index(score)
                (left, _), (_, right) = parts[at], parts[at + 1]
                node = (left[-1][0] + right[-1][0], min(score, left[-1][1], right[-1][1]))
                parts[at : at + 2] = [([*left, node], [*right, node])]
            self._trees[piece] = parts[0] if len(parts) == 1 else None
        return self._trees[piece]

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the two side by side joins nothing across their border."""
        found = self._pairs.get((before, piece))
        if found is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            found = self._pairs[before, piece] = self._border_holds(before, piece)
        return found

    def _border_holds(self, before: str, piece: str) -> bool:
        own = self._edges(piece)
        if own is None or not before:
            return own is not None
        left, right = (self._edges(before) or ([], [(before, inf)]))[1], own[0]
        i = j = 0
        while True:
            across = self.scores.get(left[i][0] + right[j][0], (-inf, 0))[0]
            next_left = left[i + 1][1] if i + 1 < len(left) else -inf
            next_right = right[j + 1][1] if j + 1 < len(right) else -inf
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == -inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _best_last(self, word: str, end: int, last: list[str], best: list[float]) -> str:
        """Last piece of the unigram segmentation of ``word[:end]`` with the best score, which is noted."""
        found, score = word[end - 1], best[end - 1] + self.unknown
        for start in range(max(0, end - self.longest), end):
            known = self.scores.get(word[start:end])
            if known and best[start] + known[0] > score:
                found, score = word[start:end], best[start] + known[0]
        best[end:] = [score]
        return found

    def _own_last(self, word: str, end: int, last: list[str], best: list[float]) -> str:
        """Last piece of the BPE encoding of ``word[:end]``. A character without a piece stands alone."""
        scores, pairs = self.scores, self._pairs
        for start in range(end - self.longest if end > self.longest else 0, end):
            piece = word[start:end]
            if piece in scores:
                pair = last[start], piece
                if pairs[pair] if pair in pairs else self._may_follow(*pair):
                    return piece
        return word[end - 1]

    def learn(self, words: set[str]) -> None:
        """Encode distinct words, sharing the states of common prefixes."""
        extend = self._own_last if self.merges else self._best_last
        scores, last, best, previous = self.scores, [""], [0.0], ""
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(extend(word, end, last, best))
            ids: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                if piece in scores:
                    ids.append(scores[piece][1])
                else:
                    ids.extend(self.bytes_from + b for b in reversed(piece.encode()))
                end -= len(piece)
            self._known[word] = ids[::-1]
            previous = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [WORDS.findall((MARK if self.dummy_prefix and t else "") + t.replace(" ", MARK)) for t in texts]
        distinct = set().union(*split)
        new = distinct - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = distinct
        self.learn(new)
        return [np.fromiter(chain.from_iterable(map(self._known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: pa.Array) -> list[str]:
        """The texts of lists of ids; bytes that form no character become replacement characters."""
        if self._bytes is None:
            self._bytes = pa.array([bytes([x]) if isinstance(x, int) else (x or "").encode() for x in self.by_id], pa.large_binary())
        found = self._bytes.take(ids.flatten())  # its pieces lie side by side, as they do in the texts
        _, starts, data = found.buffers()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
        cuts = np.frombuffer(starts, np.int64, len(found) + 1)[ends].tolist() if len(found) else [0] * len(ends)
        raw = memoryview(data or b"")
        texts = [str(raw[a:b], "utf-8", "replace").replace(MARK, " ") for a, b in zip(cuts, cuts[1:])]
        return [t[1:] if self.dummy_prefix and t.startswith(" ") else t for t in texts]


def read_pieces(path: str) -> Pieces:
    """The vocabulary of a model file."""
    model = ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    kind, normal = ModelProto.SentencePiece, model.normalizer_spec
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError("only models with identity normalisation and byte fallback are supported")
    scores = {p.piece: (p.score, i) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in scores):
        raise ValueError("a piece spans the start of a word")
    by_id = [p.piece if p.type == kind.NORMAL else int(p.piece[3:5], 16) if p.type == kind.BYTE else None for p in model.pieces]
    return Pieces(scores, by_id, by_id.index(0), model.trainer_spec.model_type == TrainerSpec.BPE, normal.add_dummy_prefix, max(map(len, scores)), min(scores.values())[0] - 10)


def encoded(pieces: Pieces, text: str | Column = "text") -> Column:
    """``ids`` of whole texts, and whether they were ``restored`` from them; a null text counts as empty."""

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(column: pa.Array) -> pa.Array:
        found, restored = [pa.array([], pa.list_(pa.int32()))], []
        for part in portions(raw_texts(column), 4096, 1 << 22):
            texts = [t.decode() for t in part]
            ids = pieces.encode(texts)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            found.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))))
            restored.extend(a == b for a, b in zip(texts, pieces.decode(found[-1])))
        return pa.StructArray.from_arrays([pa.concat_arrays(found), pa.array(restored, pa.bool_())], ["ids", "restored"])

    return encode(text)


def decoded(pieces: Pieces, ids: str | Column = "ids") -> Column:
    """Texts of arrays of ids; a null array is an empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        given = column.fill_null(pa.scalar([], column.type))
        return pa.array([t for at in range(0, len(given), 64) for t in pieces.decode(given.slice(at, 64))], pa.string())

    return decode(ids)


def encode_documents(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Ids of every document: doc_id, ``n_tokens``, ``ids`` and ``restored``.

    ``restored`` tells whether the ids decode to the text, which only a text that holds
    the word mark itself fails. A null text counts as empty.
    """
    found = documents.select("doc_id", encoded(pieces).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.restored")
