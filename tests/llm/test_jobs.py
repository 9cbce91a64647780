"""The columns that the corpus jobs return, against plain Python over the sample table."""

import os
import re
from hashlib import sha256

import pytest

from flowsentry.llm import jobs

from .helpers import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()}


def test_contamination(spark, data_dir, texts):
    windows = {}
    for r in spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")).collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 12) if w and r.item_id is not None else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(r.item_id))
    lengths = sorted({len(w) for w in windows})
    got = {r.doc_id: r for r in jobs.find_contamination(spark, data_dir).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want = (len(w), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
        assert tuple(got[doc])[1:6] == want


def test_secrets(spark, data_dir, texts):
    kinds = [("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    got = {r.doc_id: r for r in jobs.find_secrets(spark, data_dir).collect()}
    for doc, text in texts.items():
        found = [(m.start(), k, name, m.end()) for k, (name, form, group, least) in enumerate(kinds) for m in re.finditer(form, text) if len(m[group]) >= least]
        spans = ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))
        r = got[doc]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[1] == k for f in found) for k in range(3)]
        assert r.base_sha256 == sha256(spans.encode()).hexdigest()


def test_licenses(spark, data_dir, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    got = {r.doc_id: r for r in jobs.find_licenses(spark, data_dir).collect()}
    for doc, text in texts.items():
        w = words(text)
        found = [(i, label) for p, label in phrases.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
        r, places = got[doc], [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found})) and 0 <= r.score <= 1


def test_quality(spark, data_dir, texts):
    got = {r.doc_id: r for r in jobs.score_quality(spark, data_dir).collect()}
    for doc, text in texts.items():
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs, covered = {}, set()
        for i in range(len(w) - 2):
            runs.setdefault(tuple(w[i:i + 3]), []).append(i)
        for places in runs.values():
            covered |= {i + k for i in places for k in range(3)} if len(places) > 1 else set()
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        r = got[doc]
        assert tuple(r)[1:7] == (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)
        assert not (r.kept and failed)


def test_cut_texts_add_up(spark, data_dir, texts):
    for job in (jobs.remove_repeated_passages, jobs.remove_repeated_lines):
        for r in job(spark, data_dir).collect():
            data = texts[r.doc_id].encode()
            assert r.n_bytes == len(data) and 0 <= r.n_removed <= len(data) and (r.n_spans > 0) == (r.n_removed > 0)
            assert r.n_removed or r.kept_sha256 == sha256(data).hexdigest()
