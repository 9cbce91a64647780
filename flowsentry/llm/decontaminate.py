"""Benchmark passages in training documents, found with one FM-index per shard of documents.

Every passage of `window` consecutive benchmark words (a shorter item is one
passage as a whole) is searched for in the training text. A shard is the
chunk of documents a task holds at a time. Its word sequence is indexed by the
Burrows-Wheeler transform with a wavelet matrix for ranks; passages are found
by backward search, all at once, and their places by walking back to sampled
suffix positions. Overlapping places merge into removal spans.

Only benchmark words can be part of a passage, so the index leaves out runs of
benchmark words that are shorter than the shortest passage. That loses no
match and keeps the index small beside the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.textmap import WORD_BYTES, map_texts, per_worker
from flowsentry.session import Scratch

WINDOW = 13
#: Benchmark text searched in one pass over the documents; a larger benchmark takes more passes. A worker needs
#: about 10 times as much memory for a block, and three times that while it reads it.
BLOCK_BYTES = 8 << 20
SAMPLE_EVERY = 16
FOUND = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


class WaveletMatrix:
    """Counts of a symbol before a place in a sequence, one bit of the symbol per level."""

    def __init__(self, sequence: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (sequence >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, before, len(sequence) - before[-1]))
            sequence = np.concatenate((sequence[ones == 0], sequence[ones == 1]))

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        first = np.zeros_like(places)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            places = np.where(one, zeros + before[places], places - before[places])
            first = np.where(one, zeros + before[first], first - before[first])
        return places - first


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes; each 0 ends a run and differs from every other 0."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
    step = 1
    while True:
        after = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), rank.dtype)))[:len(rank)]
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class FmIndex:
    """Backward search over runs of symbols, each run closed by a 0."""

    def __init__(self, text: np.ndarray, n_symbols: int) -> None:
        order = suffix_array(text)
        self.bwt = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.ranks = WaveletMatrix(self.bwt, n_symbols)
        # a run's start is always sampled, so no walk crosses into another run
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.bwt == 0)
        self.samples = np.where(self.sampled, order, -1)

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.first[symbols] + self.ranks.rank(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of right-aligned phrases; empty where a phrase doesn't occur."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.bwt))
        for k in range(phrases.shape[1]):
            left = np.flatnonzero((lengths > k) & (low < high))
            symbols = phrases[left, phrases.shape[1] - 1 - k]
            low[left], high[left] = self.step(symbols, low[left]), self.step(symbols, high[left])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            known = self.sampled[rows]
            places[left[known]] = self.samples[rows[known]] + steps
            left, rows = left[~known], rows[~known]
            rows, steps = self.step(self.bwt[rows], rows), steps + 1
        return places


class Phrases:
    """The distinct passages of a block of benchmark items, as word numbers from 1, right-aligned in rows."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.names = sorted({item for item, _ in items})
        number, rows, owners = {item: i for i, item in enumerate(self.names)}, [np.zeros((0, window), np.int32)], []
        for item, text in items:
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.translate(WORD_BYTES).split()], np.int32)
            if len(words):
                padded = np.concatenate((np.zeros(max(window - len(words), 0), np.int32), words))
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, window))
                owners.append(np.full(len(rows[-1]), number[item]))
        self.matrix, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.matrix, axis=1)
        # each phrase's items stand together, from `first` on
        pairs = np.unique(phrase * len(self.names) + np.concatenate(owners)) if owners else np.zeros(0, np.int64)
        self.first = np.searchsorted(pairs, np.arange(len(self.matrix) + 1) * len(self.names))
        self.owners = (pairs % max(len(self.names), 1)).astype(np.int32)

    def items(self, phrase: int) -> list[str]:
        return [self.names[i] for i in self.owners[self.first[phrase]:self.first[phrase + 1]]]

    def find(self, words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places (in `words`) and phrase numbers of all occurrences. `document` is the document of each word."""
        none = np.zeros(0, np.int64)
        if not len(self.matrix) or not len(words):
            return none, none
        # runs of benchmark words within one document that can hold a phrase
        start = np.concatenate(([True], (document[1:] != document[:-1]) | (words[:-1] == 0))) & (words > 0)
        run = np.cumsum(start) * (words > 0)
        kept = np.flatnonzero((np.bincount(run)[run] >= self.lengths.min()) & (run > 0))
        if not len(kept):
            return none, none
        last = np.flatnonzero(np.diff(run[kept], append=-1)) + 1
        index = FmIndex(np.insert(words[kept], last, 0), len(self.vocabulary) + 1)
        low, high = index.search(self.matrix, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        return np.insert(kept, last, -1)[index.locate(rows)], phrase


def scan(texts: list[bytes], phrases: Phrases) -> tuple[list, list, list]:
    """Word count, merged spans of benchmark words and names of the found items, per text."""
    split = [t.translate(WORD_BYTES).split() for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    number = phrases.vocabulary.get
    words = np.fromiter((number(w, 0) for ws in split for w in ws), np.int64, int(sizes.sum()))
    document, offsets = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    places, found = phrases.find(words, document)
    spans: list[list] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    if len(places):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, places, 1)
        np.add.at(edge, places + phrases.lengths[found], -1)
        hit = np.cumsum(edge)[:-1] > 0
        new = np.concatenate(([True], document[1:] != document[:-1]))
        begins = np.flatnonzero(hit & (new | ~np.concatenate(([False], hit[:-1]))))
        ends = np.flatnonzero(hit & np.concatenate((new[1:] | ~hit[1:], [True]))) + 1
        for d, a, b in zip(document[begins].tolist(), begins.tolist(), ends.tolist(), strict=True):
            spans[d].append({"start": a - int(offsets[d]), "end": b - int(offsets[d])})
        for d, p in np.unique(np.stack((document[places], found)), axis=1).T.tolist():
            items[d].update(phrases.items(p))
    return sizes.tolist(), spans, [sorted(x) for x in items]


def scan_block(items: Broadcast, name: str, window: int, texts: list[bytes]) -> tuple[list, list, list]:
    """Scan for one block of the benchmark. A worker keeps the phrases of one block only."""
    held = per_worker("phrases", dict)
    if name not in held:
        held.clear()
        held[name] = Phrases(items.value, window)
    return scan(texts, held[name])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str], text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", name: str = "found",
                            window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns `keep` of every document and the struct `name`: n_words, spans, items.

    `spans` are disjoint ranges of words (from 0, end exclusive) that belong to
    benchmark passages, `items` the ids (as strings, sorted) of the items they
    come from. The benchmark is searched in blocks of bounded size, each in
    one pass over the documents, which is written before the next. A null text has no words; benchmark rows
    without id or words find nothing; repeated rows change nothing.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    items = items.where("item is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // block_bytes
    made, scratch = [], Scratch(docs.sparkSession, "benchmark-blocks")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) if blocks > 1 else items
        sent = docs.sparkSession.sparkContext.broadcast([(r.item, r.text.encode()) for r in part.toLocalIterator()])
        find = partial(scan_block, sent, uuid.uuid4().hex, window)
        column = name if blocks == 1 else f"__found_{block}"
        kept = [*keep, *made] if block == blocks - 1 else docs.columns
        before, docs = docs, map_texts(docs, text, kept, column, FOUND, find)
        if block < blocks - 1:
            docs = scratch.materialize(docs)
            scratch.drop(*[before] if made else [])
        made.append(column)
    return docs if blocks == 1 else docs.withColumn(name, merged(made)).drop(*made)


def merged(columns: Sequence[str]) -> F.Column:
    """One struct from the finds of several benchmark blocks."""
    spans = F.array_sort(F.flatten(F.array(*[F.col(c).spans for c in columns])))
    joined = F.aggregate(spans, F.slice(spans, 1, 0), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1).end >= s.start),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, s.end).alias("end")))),
    ).otherwise(F.concat(done, F.array(s))))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in columns]))))
    return F.struct(F.col(columns[0]).n_words.alias("n_words"), joined.alias("spans"), items.alias("items"))


def words_hit(found: str = "found") -> F.Column:
    """How many words of a document lie in benchmark passages."""
    return F.aggregate(F.col(found).spans, F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)


def is_contaminated(found: str = "found") -> F.Column:
    """Whether at least a twentieth of a document's words are benchmark passages."""
    return (words_hit(found) > 0) & (20 * words_hit(found) >= F.col(found).n_words)
