"""Packing token sequences into windows of fixed length, best fit first.

Documents are tokenized where they are read. What is longer than a window is
cut into full windows at once; only the remainders, one small row per
document, are shuffled. Each task then places its remainders longest first
into the open window with the least room that still fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.textmap import map_texts
from flowsentry.llm.tokens import load_pieces

WINDOW = 1024
#: Remainders packed together; a multiple of this bounds a task's memory.
REMAINDERS = 200_000
PIECE = "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>"
PACKED = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenWindows:
    """Windows by the room they have left, in a segment tree over all amounts of room."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least `length`, and that room."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each length, given in descending order."""
    chosen, offsets, opened, free = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0, OpenWindows(window)
    for i, length in enumerate(lengths.tolist()):
        chosen[i], room = free.take(length) or (opened, window)
        opened += chosen[i] == opened
        offsets[i] = window - room
        if room > length:
            free.add(room - length, int(chosen[i]))
    return chosen, offsets


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it starts, its length and checksum, its window and offset there.

    A document is its token ids and `end_id`, so an empty or null text has one
    id. Pieces are contiguous; `sequence_id` names a window, in which offsets
    run from 0 without gaps. A window filled to less than `window` ids is to
    be padded. Rows that share a doc_id are packed as documents of their own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(texts: list[bytes]) -> tuple[list, list]:
        pieces, total, out = load_pieces(tokenizer), [], []
        for t in texts:
            ids = pieces.ids(t.decode()) + end
            total.append(len(ids) // 4)
            out.append([{"start": a // 4, "length": min(4 * window, len(ids) - a) // 4,
                         "ids_crc32": zlib.crc32(ids[a:a + 4 * window])} for a in range(0, len(ids), 4 * window)])
        return total, out

    cuts = map_texts(docs, text, [doc_id], "cut", f"doc_tokens bigint, pieces {PIECE}", cut)
    rows = cuts.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col("cut.doc_tokens").alias("doc_tokens"),
                       F.inline("cut.pieces")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    columns = rows.columns
    # full windows need no partner, yet they travel with the remainders: small rows, and the text is tokenized once
    mix = F.xxhash64("doc_id", "start", "ids_crc32")
    # in a fixed order, a task that runs again packs the same pieces together
    spread = rows.repartition(mix).sortWithinPartitions(mix, *columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        task, used, held, size = TaskContext.get().partitionId() << 36, 0, [], 0

        def packed() -> pd.DataFrame:
            part = pd.concat(held).sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
            part["sequence_id"], part["offset"] = best_fit(part["length"].to_numpy(), window)
            part["sequence_id"] += task + used
            return part

        for frame in batches:
            held.append(frame)
            size += len(frame)
            if size >= REMAINDERS:
                part = packed()
                used, held, size = int(part["sequence_id"].max()) + 1 - task, [], 0
                yield part
        if size:
            yield packed()

    return spread.mapInPandas(place, PACKED).select(*columns, "sequence_id", "offset")
