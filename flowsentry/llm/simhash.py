"""Near-duplicate documents by 64-bit similarity fingerprints, compared at covering-code anchors.

Two 23-bit parts of a fingerprint are each covered by the binary Golay code,
whose words lie within 3 bits of every value. A pair of code words is an
anchor. Every fingerprint has a home, its nearest anchor, and also goes to all
anchors within the covering radius plus the allowed bit distance. Two
fingerprints within that distance therefore meet at the home of one of them,
and only fingerprints at one anchor are compared.

Equal fingerprints are one node. Links between nodes are joined into groups by
`connected`; neither links nor groups ever pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.components import connected
from flowsentry.llm.textmap import LOWER_BYTES, map_texts, per_worker, row_key
from flowsentry.session import Scratch

#: Generator polynomial of the binary Golay code of 23 bits, and its covering radius.
GOLAY, BITS, RADIUS = 0b110001110101, 23, 3
PART = (1 << BITS) - 1


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles."""
    import xxhash

    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs)), "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders by the generator polynomial; 0 for code words."""
    values = values.copy()
    for bit in range(BITS - 1, 10, -1):
        values ^= np.where(values >> bit & 1, GOLAY << (bit - 11), 0)
    return values


def code_words_near(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the changes that lead to a code word within RADIUS + distance bits, and by how much each exceeds RADIUS."""
    changes = [(sum(1 << b for b in bits), max(0, n - RADIUS)) for n in range(RADIUS + distance + 1) for bits in combinations(range(BITS), n)]
    change, excess = np.array(changes, np.int64).T
    syndrome = syndromes(change)
    order = np.argsort(syndrome, kind="stable")
    counts = np.bincount(syndrome, minlength=2048)
    column = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    table, over = np.zeros((2048, counts.max()), np.int64), np.full((2048, counts.max()), distance + 1)
    table[syndrome[order], column], over[syndrome[order], column] = change[order], excess[order]
    return table, over


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint index, anchor, whether it is its home) for all anchors a fingerprint goes to."""
    table, over = per_worker(f"anchors:{distance}", lambda: code_words_near(distance))
    low, high = prints & PART, prints >> BITS & PART
    a, b = syndromes(low), syndromes(high)
    beyond = over[a][:, :, None] + over[b][:, None, :]
    which, i, j = np.nonzero(beyond <= distance)
    anchor = (low[which] ^ table[a[which], i]) | (high[which] ^ table[b[which], j]) << BITS
    return which, anchor, beyond[which, i, j] == 0


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column `print`) that differ in at most `distance` bits."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part in np.array_split(values, max(1, len(values) // 2000)):
                which, anchor, home = anchors(part, distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[which]), pa.array(home)], names=["anchor", "print", "home"])

    placed = prints.mapInArrow(replicate, "anchor bigint, print bigint, home boolean")
    homes = placed.where("home").select("anchor", F.col("print").alias("a"))
    guests = placed.select("anchor", F.col("print").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    # sizes are estimated from the fingerprints alone, though each goes to dozens of anchors: never collect them for a broadcast
    return homes.hint("merge").join(guests, "anchor").where(near).select("a", "b").distinct()


def fingerprints(docs: DataFrame, keep: list[str], shingle: int, text: str) -> DataFrame:
    """The columns `keep` and made.print, the fingerprint as a signed number."""
    signed = lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64).tolist()]
    return map_texts(docs, text, keep, "made", "print bigint", signed)


def first_of_groups(prints: DataFrame, row: str, distance: int, scratch: Scratch) -> DataFrame:
    """Per fingerprint, the column `first`: the least value of `row` in its group."""
    nodes = scratch.materialize(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min(row).alias("least")))
    roots = connected(scratch.materialize(links(nodes.select(F.col("node").alias("print")), distance)), scratch)
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least").alias("first"))
    return grouped.join(least, "root").select(F.col("node").alias("fingerprint"), "first")


def group_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (signed 64 bits) and component_id, the smallest doc_id of its group.

    A group is all documents reachable over fingerprints that differ in at most
    `distance` (up to 2) bits. A text without words, or null, has fingerprint 0
    and links like any other. Rows without an id get a fingerprint and group,
    but name no group; a group of such rows only has a null component_id.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = fingerprints(docs, [doc_id], shingle, text)
    prints = scratch.materialize(prints.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col("made.print").alias("fingerprint")))
    named = first_of_groups(prints, "doc_id", distance, scratch)
    # many copies make a small file of many rows, so its size says little about the memory of a broadcast
    return prints.hint("merge").join(named, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every group, unchanged: the one with the smallest id, then text hash. Rows without an id come last."""
    scratch, key = Scratch(docs.sparkSession, "near-duplicates"), ["__unnamed", "__id", "__hash"]
    number, digest = F.col(f"`{doc_id}`").cast("bigint"), row_key(doc_id, text)[1]
    # no part of the key is null, so that the join and the removal of copies share one shuffle
    keyed = docs.withColumns(dict(zip(key, (number.isNull(), F.coalesce(number, F.lit(0)), digest), strict=True)))
    prints = fingerprints(keyed, key, shingle, text)
    prints = scratch.materialize(prints.select(F.struct(*key).alias("row"), F.col("made.print").alias("fingerprint")))
    kept = first_of_groups(prints, "row", distance, scratch).select("first.*").distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates(key).select(docs.columns)
