"""The prefix trie against one that holds every opening in plain Python, and the radix tree against a dict."""

import random
from hashlib import sha256

import pytest

from flowsentry.llm import trie
from flowsentry.llm.radix import Node, find

from .helpers import rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, parent int"


def invented(n, seed):
    """Made-up chats from a few sentences, so that many share openings; some are long, some equal."""
    rng = random.Random(seed)
    out = []
    for c in range(n):
        length = rng.choice([1, 2, 3, 4, 6]) if c % 50 else 70
        out += [(c, t, rng.choice(["user", None]) if t % 5 == 4 else "user", rng.choice(["Hi", "", None, "Yes é"]) if t < 3 else "go on " * (t % 4), "x", t) for t in range(length)]
    return out


def expected(table, ids=()):
    chats = {i: [] for i in ids}
    for c, turn, role, text, *_ in table:
        if c is not None:
            chats.setdefault(c, []).append(((turn is not None, turn or 0), role or "", text or ""))
    chats = {c: tuple((role, text) for _, role, text in sorted(said)) for c, said in chats.items()}
    members = {}
    for c, said in chats.items():
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for said in members:
        if said:
            children[said[:-1]] += 1
    for said, found in members.items():
        for d in range(len(said) + 1):
            leaves[said[:d]] += not children[said]
            saved[said[:d]] += (len(found) - 1) * len(said[-1][1]) if said else 0
    ends = lambda said: sha256(",".join(str(c) for c in sorted(members[said]) if chats[c] == said).encode()).hexdigest()
    return sorted(((min(m), len(s), min(members[s[:-1]]) if s else None, len(m), children[s], leaves[s], saved[s], ends(s)) for s, m in members.items()), key=repr)


@pytest.mark.parametrize(("run_turns", "run_strings"), [(50_000, 10_000), (40, 10)])
def test_equals_all_openings(spark, monkeypatch, run_turns, run_strings):
    monkeypatch.setattr(trie, "RUN_TURNS", run_turns)
    monkeypatch.setattr(trie, "RUN_STRINGS", run_strings)
    monkeypatch.setattr(trie, "LIST_IDS", 3)
    table = invented(400, 1)
    ids = spark.createDataFrame([(5,), (1000,), (1001,)], "conv_id int")
    turns = spark.createDataFrame(table, SCHEMA).repartition(4)
    assert rows(trie.build_trie(turns, ids)) == expected(table, [5, 1000, 1001])


def test_odd_rows(spark):
    table = [(1, None, "a", "b", "x", 1), (1, 3, None, None, "x", 1), (1, 3, "u", "one of two turns 3", "x", 1), (None, 1, "a", "b", "x", 1), (-7, 1, "a", "b", None, None), (-7, 1, "a", "b", None, None)]
    assert len(rows(trie.build_trie(spark.createDataFrame(table, SCHEMA)))) == 1 + 3 + 1
    assert trie.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_tree_finds_all_strings():
    rng = random.Random(2)
    keys = {bytes(rng.choices(range(256), k=rng.randint(0, 5))) for _ in range(3000)} | {bytes([7] * k) for k in range(40)} | {bytes([1, 2, 3, 4, 5, 6, k]) for k in range(30)}
    root = Node()
    for i, key in enumerate(keys):
        find(root, key).end = i
    assert [find(root, key).end for key in keys] == list(range(len(keys)))
    sizes, stack = set(), [root]
    while stack:
        node = stack.pop()
        sizes.add((node.index is None, len(node.below) > 16))
        stack += node.children()
    assert {(True, True), (False, True), (False, False)} <= sizes
