"""Packing of documents into training sequences with bounded memory.

Each partition keeps a fixed number of open windows. A document fills whole windows
first; its remainder goes to the open window that it leaves fullest. If none has
room, the fullest is topped up with the start of the remainder and emitted. What is
left open at the end of a partition is merged: first within the partition, which
leaves one window at most, then over groups of partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.session import checkpoint_dir

#: Partitions whose last windows are merged by one task.
MERGED_PARTITIONS = 64
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
SCHEMA = ", ".join(f"{c} long" for c in COLUMNS)


@dataclass
class Piece:
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length]), Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[length:])


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


class Packer:
    """Places pieces online; finished windows go to ``emit``."""

    def __init__(self, size: int, max_open: int, min_piece: int, emit: Callable[[list[Piece]], None]) -> None:
        self.size, self.max_open, self.min_piece, self.emit = size, max_open, min_piece, emit
        self.open: list[Window] = []

    def place(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            self.emit([full])
        while len(piece.ids):
            room = [w for w in self.open if w.free >= len(piece.ids)]
            if room:
                window = min(room, key=lambda w: w.free)
            elif len(self.open) < self.max_open:
                self.open.append(window := Window(self.size))
            else:
                window = min(self.open, key=lambda w: w.free)
                if window.free >= self.min_piece:
                    head, piece = piece.cut(window.free)
                    window.add(head)
                self._close(window)
                continue
            window.add(piece)
            if not window.free:
                self._close(window)
            return

    def _close(self, window: Window) -> None:
        self.open.remove(window)
        self.emit(window.pieces)

    def merge(self) -> list[Piece]:
        """Fill the open windows from one another; the pieces of the last, unfilled one are returned."""
        last = Window(self.size)
        for piece in [p for w in sorted(self.open, key=lambda w: w.free) for p in w.pieces]:
            while len(piece.ids) > last.free:
                head, piece = piece.cut(last.free)
                last.add(head)
                self.emit([p for p in last.pieces if len(p.ids)])
                last = Window(self.size)
            last.add(piece)
        self.open = []
        if not last.free:
            self.emit(last.pieces)
            return []
        return last.pieces


def _rows(pieces: list[Piece], sequence_id: int) -> Iterator[tuple[int, ...]]:
    offset = 0
    for p in pieces:
        yield p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens, sequence_id, offset
        offset += len(p.ids)


def pack(documents: DataFrame, encode: Callable[[str], np.ndarray], end_id: int = 1, size: int = 2048, max_open: int = 32, min_piece: int = 16) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``size`` tokens.

    A document is ``encode(text)`` and ``end_id``; a null text counts as empty. Every
    token lies in exactly one piece. One row per piece: where it starts in its
    document, its length, the crc32 of its ids as little-endian 32-bit numbers, the
    document's length, and its sequence and offset there. A sequence is full but for
    a gap of under ``min_piece`` tokens, too short for a piece of its own; the last
    tokens of all become sequences whose lengths are powers of two.
    """
    checkpoint_dir(documents.sparkSession)

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        part, count = TaskContext.get().partitionId(), 0

        def emit(pieces: list[Piece]) -> None:
            nonlocal count
            done.extend((*row, None) for row in _rows(pieces, part << 32 | count))
            count += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in done], pa.int64() if i < 7 else pa.binary()) for i in range(8)]
            done.clear()
            return pa.RecordBatch.from_arrays([*columns, pa.array([part] * len(columns[0]), pa.int64())], names=[*COLUMNS, "ids", "part"])

        packer = Packer(size, max_open, min_piece, emit)
        for rows in batches:
            for doc_id, text in zip(rows.column(0), rows.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_id).astype(np.uint32)
                packer.place(Piece(doc_id.as_py(), 0, len(ids), ids))
            yield batch()
        for p in packer.merge():
            done.append((p.doc_id, p.start, len(p.ids), None, p.doc_tokens, None, None, p.ids.tobytes()))
        yield batch()

    placed = documents.select("doc_id", "text").mapInArrow(partition, f"{SCHEMA}, ids binary, part long").checkpoint()

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple[int, ...]] = []
        base, count = int(group["part"].iloc[0]) // MERGED_PARTITIONS, 0

        def emit(pieces: list[Piece]) -> None:
            nonlocal count
            rows.extend(_rows(pieces, 1 << 62 | base << 32 | count))
            count += 1

        packer = Packer(size, 1, 1, emit)
        packer.open = [Window(0, [Piece(r.doc_id, r.start, r.doc_tokens, np.frombuffer(r.ids, np.uint32)) for r in group.sort_values(["part", "doc_id", "start"]).itertuples()])]
        rest = packer.merge()
        left = sum(len(p.ids) for p in rest)
        while left:
            length = 1 << left.bit_length() - 1
            packer = Packer(length, 1, 1, emit)
            packer.open = [Window(0, rest)]
            rest, left = packer.merge(), left - length
        return pd.DataFrame(rows, columns=list(COLUMNS))

    leftovers = placed.where("ids IS NOT NULL").groupBy(F.floor(F.col("part") / MERGED_PARTITIONS)).applyInPandas(merged, SCHEMA)
    return placed.where("ids IS NULL").select(*COLUMNS).union(leftovers)
