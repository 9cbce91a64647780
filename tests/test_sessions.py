"""Sessions by windows and by composed transitions equal a sequential fold, however a host's rows are cut."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flowsentry.operators.outcomes import final_sessions
from flowsentry.operators.sessions import blocked_keys, session_trace, state_counts


def fold(ranks):
    state, strikes, streak, out = "NORMAL", 0, 0, []
    for r in ranks:
        if state != "BLOCKED":
            if r == 4:
                state = "BLOCKED"
            elif r is not None:
                streak, strikes = 0, strikes + 1
                state = "BLOCKED" if strikes >= 3 else "SUSPICIOUS"
            elif state == "SUSPICIOUS":
                streak += 1
                if streak >= 5:
                    state, strikes, streak = "NORMAL", 0, 0
        out.append((state, strikes))
    return out


# '.' is a clean row, 'a' a non-critical alert, 'C' a critical one.
CASES = {
    "...": ("NORMAL", 0),
    "a....": ("SUSPICIOUS", 1),
    "a.....": ("NORMAL", 0),
    "a....a....a": ("BLOCKED", 3),
    "aa.....a": ("SUSPICIOUS", 1),
    "C": ("BLOCKED", 0),
    "aaC": ("BLOCKED", 2),
    "aaa.....a": ("BLOCKED", 3),
}


def _ranks(text):
    return [None if ch == "." else (4 if ch == "C" else 2) for ch in text]


def test_hand_cases(spark):
    rows = [(seq, i * 3, r) for seq in CASES for i, r in enumerate(_ranks(seq))]
    df = spark.createDataFrame(rows, "host string, conn_id long, rank int")
    finals = {r.host: (r.state, r.strikes) for r in final_sessions(df, "host", "conn_id", "rank").collect()}
    assert finals == CASES


@pytest.mark.parametrize("block_width", [1, 3, 7, 1 << 22])
def test_random_sequences_match_fold(spark, block_width):
    rnd = random.Random(7)
    rows, expect = [], {}
    for k in range(150):
        n = rnd.randint(1, 30)
        ranks = [rnd.choice([None] * 5 + [1, 2, 3] + ([4] if rnd.random() < 0.3 else [])) for _ in range(n)]
        ids = sorted(rnd.sample(range(500), n))
        rows += [(f"h{k}", c, r) for c, r in zip(ids, ranks)]
        expect[f"h{k}"] = [(c, s, t) for c, (s, t) in zip(ids, fold(ranks))]
    rows.append((None, 1, 4))
    df = spark.createDataFrame(rows, "host string, conn_id long, rank int")
    got = {}
    for r in session_trace(df, "host", "conn_id", "rank", block_width=block_width).collect():
        got.setdefault(r.host, []).append((r.step, r.conn_id, r.state, r.strikes))
    assert None not in got
    for host, exp in expect.items():
        steps = sorted(got[host])
        assert [s for s, *_ in steps] == list(range(1, len(exp) + 1))
        assert [(c, s, t) for _, c, s, t in steps] == exp


def test_copies_are_separate_steps(spark):
    df = spark.createDataFrame([("h", 1, 2), ("h", 1, 2), ("h", 1, 2)], "host string, conn_id long, rank int")
    final = final_sessions(df, "host", "conn_id", "rank").collect()[0]
    assert (final.state, final.strikes, final.steps) == ("BLOCKED", 3, 3)


def test_counts_and_blocked_listing(spark):
    rows = [(seq, i, r) for seq in CASES for i, r in enumerate(_ranks(seq))]
    finals = final_sessions(spark.createDataFrame(rows, "host string, conn_id long, rank int"), "host", "conn_id", "rank")
    c = state_counts(finals).collect()[0]
    assert (c.normal, c.suspicious, c.blocked, c.total) == (2, 2, 4, 8)
    listed = [(r.rank, r.host, r.strikes) for r in blocked_keys(finals, "host", 5).collect()]
    assert listed == [(1, "C", 0), (2, "a....a....a", 3), (3, "aaC", 2), (4, "aaa.....a", 3)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "host string, conn_id long, rank int")
    c = state_counts(final_sessions(df, "host", "conn_id", "rank")).collect()[0]
    assert (c.normal, c.suspicious, c.blocked, c.total) == (0, 0, 0, 0)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_busy_hosts_are_reduced_in_parts(spark, batch_rows):
    """One host has most rows; its outcome, and what came after it was blocked, equal a loop over all rows."""
    rnd = random.Random(11)
    rows = []
    for host, n, alerts in (("busy", 4000, 0.02), ("calm", 900, 0.0), ("few", 3, 0.9), ("late", 2500, 0.05)):
        for _ in range(n):
            rank = rnd.choice([1, 2, 3]) if rnd.random() < alerts else None
            rows.append((host, rnd.randrange(10 ** 6), 4 if rnd.random() < 0.0005 and host == "busy" else rank, rnd.choice([0, 1, None])))
    rows = [*dict(((r[0], r[1]), r) for r in rows).values()]
    expect = {}
    for host in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == host), key=lambda r: r[1])
        states = fold([r[2] for r in own])
        at = next((i for i, (s, _) in enumerate(states) if s == "BLOCKED"), None)
        after = own[at + 1:] if at is not None else []
        expect[host] = (*states[-1], len(own), own[at][1] if at is not None else None, sum(r[3] == 1 for r in own),
                        sum(r[3] == 1 for r in after), sum(r[3] == 0 for r in after))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "host string, conn_id long, rank int, attack int")
        got = final_sessions(df, "host", "conn_id", "rank", F.col("attack")).drop("code").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert {r.host: tuple(r)[1:] for r in got} == expect
