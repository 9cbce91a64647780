"""Removal of long byte strings that occur more than once, with a family of suffix arrays.

Every string of `LENGTH` bytes contains a sampled place chosen by its content
alone, so equal strings are sampled alike wherever they are. A suffix array
holds the suffixes at sampled places, in order of their first bytes and of a
hash of their first CORE bytes. Each batch of documents gets its own suffix
array, which is joined by equality with the arrays before it: suffixes that agree
over CORE bytes mark possible matches. Arrays of equal size then merge into one
of twice the size, so a corpus of n batches has at most log n arrays.

Suffixes with a match are checked over the full LENGTH. All strings around a
sampled place are judged together: if the stretch they cover occurs again, all
of them do; if no other place has the part they share, none does. Only between
the two are they split, into groups of GROUP strings and then single strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.textmap import map_texts, row_key, without_spans
from flowsentry.session import Scratch

LENGTH = 400
CORE = LENGTH // 2
BATCHES = 4
GROUP = 16
PLACES = "array<struct<head:bigint,core:bigint,stretch:bigint,place:int,first:int,last:int>>"


def sampled_places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places such that each LENGTH-byte string has one in its first half, and the first and last such string of each place."""
    strings = len(text) - LENGTH + 1
    if strings < 1:
        none = np.zeros(0, np.int64)
        return none, none, none
    grams = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, wide = 1, LENGTH - CORE + 1
    while width < wide:  # the least of ever wider windows; its low half is the place
        step = min(width, wide - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least[:strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], first, np.append(first[1:], strings) - 1


def sample_suffixes(texts: list[bytes]) -> list[pa.Array]:
    """Per text its sampled suffixes: first 8 bytes, hash of CORE bytes, hash of the stretch of all its strings, and their range."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    counts, heads, cores, stretches, spots, firsts, lasts = [0], [], [], [], [], [], []
    for t in texts:
        place, first, last = sampled_places(t)
        counts.append(len(place))
        for p, a, b in zip(place.tolist(), first.tolist(), last.tolist(), strict=True):
            heads.append(t[p:p + 8])
            cores.append(digest(t[p:p + CORE]))
            stretches.append(digest(t[a:b + LENGTH]))
        spots.append(place)
        firsts.append(first)
        lasts.append(last)
    signed = lambda hashes: np.array(hashes, np.uint64).view(np.int64)
    # signed order of the flipped number is byte order
    head = (np.frombuffer(b"".join(heads), ">u8").astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
    rows = pa.StructArray.from_arrays([pa.array(head), pa.array(signed(cores)), pa.array(signed(stretches)), *(
        pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int32)) for x in (spots, firsts, lasts))],
        names=["head", "core", "stretch", "place", "first", "last"])
    return [pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)]


class SuffixArrays:
    """Arrays of sampled suffixes, their sizes powers of two in batches, and the suffixes found to match."""

    def __init__(self, scratch: Scratch) -> None:
        self.scratch = scratch
        self.arrays: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch (columns head, core): scan it against all arrays, then merge arrays of equal size."""
        new = self.write(suffixes.groupBy("head", "core").agg(F.count("*").alias("copies")))
        self.matches.append(new.where("copies > 1").select("head", "core"))
        self.matches += [new.join(old, ["head", "core"], "left_semi").select("head", "core") for _, old in self.arrays]
        found = self.scratch.materialize(self.matches[0].unionByName(self.union(self.matches[1:], self.matches[0].limit(0))).distinct())
        self.matches, size = [found], 1
        while self.arrays and self.arrays[-1][0] == size:
            _, old = self.arrays.pop()
            merged = self.write(old.unionByName(new).groupBy("head", "core").agg(F.sum("copies").alias("copies")))
            self.scratch.drop(old, new)
            new, size = merged, 2 * size
        self.arrays.append((size, new))

    def write(self, rows: DataFrame) -> DataFrame:
        return self.scratch.materialize(rows.sortWithinPartitions("head", "core"))

    @staticmethod
    def union(tables: Sequence[DataFrame], none: DataFrame) -> DataFrame:
        for t in tables:
            none = none.unionByName(t)
        return none


def split_stretches(group: int, texts: list[bytes], asked: list) -> list[list]:
    """The asked stretches in groups of strings, cut at fixed distances from their place: hash of the shared part, and of all."""
    import xxhash

    made = []
    for t, rows in zip(texts, asked, strict=True):
        parts = []
        for r in rows:
            p, a = r["place"], r["first"]
            while a <= r["last"]:
                near = (p - a) // group * group  # the group's least distance to the place
                b = min(p - near, r["last"])
                core = xxhash.xxh3_64_intdigest(t[p - near:p - near - group + 1 + LENGTH], near)
                stretch = xxhash.xxh3_64_intdigest(t[a:b + LENGTH], (p - a) << 16 | p - b)
                parts.append({"core": core - (core >> 63 << 64), "stretch": stretch - (stretch >> 63 << 64), "place": p, "first": a, "last": b, "copies": r["copies"]})
                a = b + 1
        made.append(parts)
    return [made]


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Byte spans (__id, __hash, start, end) that cover every string of LENGTH bytes that starts at more than one place."""
    scratch = Scratch(docs.sparkSession, "suffixes")
    key, place = ["__id", "__hash"], ["place", "first", "last"]
    keyed = docs.select(*row_key(doc_id, text), F.col(f"`{text}`").cast("string").alias("text"))
    sampled = map_texts(keyed, "text", key, "made", f"places {PLACES}", sample_suffixes).select(*key, F.inline("made.places"))
    sampled = scratch.materialize(sampled.withColumn("batch", F.pmod("__hash", F.lit(batches))))

    family = SuffixArrays(scratch)
    for batch in range(batches):
        family.add(sampled.where(F.col("batch") == batch))
    rows = scratch.materialize(sampled.drop("batch").join(family.matches[0], ["head", "core"], "left_semi").drop("head").withColumn("copies", F.lit(1).cast("bigint")))
    scratch.drop(sampled, *(a for _, a in family.arrays))

    spans, texts = None, None
    for group in (GROUP, 1, 0):
        kinds = scratch.materialize(rows.groupBy("core", "stretch").agg(F.sum("copies").alias("copies"), F.min(F.struct(*key, *place)).alias("one")))
        whole = rows.where("copies = 1").join(kinds.where("copies > 1"), ["core", "stretch"], "left_semi")
        found = whole.select(*key, F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
        spans = found if spans is None else spans.unionByName(found)
        if not group:
            return spans
        # one text for each kind of stretch is enough to split it
        unlike = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
        asked = kinds.join(unlike, "core", "left_semi").select("one.*", "copies").groupBy(*key).agg(F.collect_list(F.struct(*place, "copies")).alias("asked"))
        asked = asked.toDF("id", "hash", "asked")
        same = F.col("id").eqNullSafe(F.col("__id")) & (F.col("hash") == F.col("__hash"))
        if texts is None:
            texts = scratch.materialize(keyed.join(asked.drop("asked"), same, "left_semi").dropDuplicates(key))
        parts = map_texts(texts.join(asked, same), "text", key, "made", "parts array<struct<core:bigint,stretch:bigint,place:int,first:int,last:int,copies:bigint>>",
                          partial(split_stretches, group), also=["asked"])
        rows = scratch.materialize(parts.select(*key, F.inline("made.parts")))


def remove_repeats(docs: DataFrame, keep: Sequence[str], doc_id: str = "doc_id", text: str = "text", name: str = "cut",
                   batches: int = BATCHES) -> DataFrame:
    """The columns `keep` of every document and the struct `name`: kept, n_bytes, n_removed, n_spans.

    `kept` is the text as UTF-8 bytes without any byte covered by a string of
    LENGTH bytes that starts at another place too, in any document. All copies
    go, judged on the text as given. Matches never cross documents. A null text
    is empty; a row that repeats another is a copy of it.
    """
    return without_spans(docs, repeated_spans(docs, doc_id, text, batches), keep, doc_id, text, name)
