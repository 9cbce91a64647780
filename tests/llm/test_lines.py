"""Removed lines against a comparison of all pairs."""

import random
import re

from flowsentry.llm import lines

from .helpers import rows


def token_set(line):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_long_texts_leave_no_tables_behind(monkeypatch):
    kept = {}
    monkeypatch.setattr(lines, "per_worker", lambda key, make: kept.setdefault(key, make()))
    for n in (400_000, 500_000, 600_000):
        found = lines.read_lines([b"a few words\n" * n, b"end"])
        assert len(found.first) == n + 1 and len(set(found.words.tolist())) == 4
        lines.read_lines([b"short"])
    assert {len(t) for tables in kept.values() for t in tables} == {2 * lines.CHUNK_BYTES}


def test_texts_are_cut_into_lines_twice(spark, monkeypatch):
    read, cut = lines.read_lines, spark.sparkContext.accumulator(0)

    def counted(texts):
        cut.add(sum(map(len, texts)))
        return read(texts)

    monkeypatch.setattr(lines, "read_lines", counted)
    texts = [" ".join(f"word{n}x{i}" for i in range(20)) for n in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert lines.remove_repeated_lines(docs, keep=["doc_id"]).where("cut.n_removed > 0").count() == 0
    assert cut.value == 2 * sum(map(len, texts))
