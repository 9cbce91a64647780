"""Byte-pair token counts by merging all words of a batch at once.

Texts are split into the pieces between single spaces. Pieces that are new to
the worker are split into words by the tokenizer's own pattern, held as one
ragged array of symbols, and merged in rounds: in each round every word applies
its pair of lowest rank, at all of its places. A word's count is the number of
symbols left when no pair has a rank.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from flowsentry.llm.textmap import map_texts, per_worker
from flowsentry.llm.tokens import REMEMBERED, WORDS, byte_letters, split_pieces, white_space


class MergeTable:
    """Ranked pairs of a byte-pair vocabulary file, and counts of texts and pieces."""

    def __init__(self, path: str) -> None:
        import regex

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.letters = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in file.get("added_tokens", [])) or r"(?!)")
        self.words = regex.compile(white_space(WORDS))
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; the number of pairs where there is none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def count(self, words: Sequence[bytes]) -> np.ndarray:
        """Symbols left of each (non-empty) word after all merges."""
        none, total = len(self.keys), np.array([len(w) for w in words], np.int64)
        symbols = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), total)
        while len(symbols) > 1:
            ranks = np.append(self.rank(symbols[:-1], symbols[1:]), none)
            ranks[:-1][word[1:] != word[:-1]] = none
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            chosen = np.flatnonzero((ranks == lowest) & (lowest < none))
            if not len(chosen):
                break
            # in a run like aaa the pairs overlap: every second one is applied, from the left
            run = np.concatenate(([True], np.diff(chosen) > 1))
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            np.subtract.at(total, word[chosen], 1)
            symbols[chosen] = self.merged[ranks[chosen]]
            left = lowest < none  # words without a ranked pair are done
            left[chosen + 1] = False
            symbols, word = symbols[left], word[left]
        return total

    def learn(self, pieces: Sequence[str]) -> dict[str, int]:
        """Token counts of pieces, all merged together."""
        split = [self.words.findall(p) for p in pieces]
        flat = [w.encode() for ws in split for w in ws]
        if not flat:
            return dict.fromkeys(pieces, 0)
        sums = np.concatenate(([0], np.cumsum(self.count(flat))))
        ends = np.cumsum([len(ws) for ws in split])
        return dict(zip(pieces, (sums[ends] - sums[np.concatenate(([0], ends[:-1]))]).tolist(), strict=True))

    def texts(self, texts: Sequence[str]) -> list[int]:
        """Token counts of whole texts. A special string inside a text is one token."""
        split = [[p for s in self.specials.split(t) for p in split_pieces(s)] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = {p for ps in split for p in ps if p not in known}
        learned = sorted(new)
        known.update(self.learn(learned))
        counts = [sum(map(known.__getitem__, ps)) + sum(1 for _ in self.specials.finditer(t))
                  for t, ps in zip(texts, split, strict=True)]
        for p in learned:
            if len(p) > 64:
                del known[p]
        return counts


def count_tokens(docs: DataFrame, vocabulary: str, keep: Sequence[str], text: str = "text", name: str = "counts") -> DataFrame:
    """The columns `keep` of every document and the struct `name`: n_bytes and n_tokens of the whole text.

    `vocabulary` is a byte-level byte-pair tokenizer file. A null text is
    empty: no bytes, no tokens.
    """

    def work(texts: list[bytes]) -> tuple[list[int], list[int]]:
        table = per_worker(f"merges:{vocabulary}", lambda: MergeTable(vocabulary))
        return [len(t) for t in texts], table.texts([t.decode() for t in texts])

    return map_texts(docs, text, keep, name, "n_bytes bigint, n_tokens bigint", work, chunk_bytes=4 << 20)
