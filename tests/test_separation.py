"""Attribute separation, alarm budgets and proposed rules, against loops over small made-up rows."""

from __future__ import annotations

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from flowsentry.operators.mining import rule_candidates
from flowsentry.operators.profile import dedupe
from flowsentry.operators.separation import alarm_outcomes, alarm_thresholds, separation
from flowsentry.plans import mlp_jobs, profile_jobs

NAN = float("nan")


def test_separation_counts_pairs(spark):
    rng = random.Random(3)
    values = [None, NAN, -0.0, 0.0, 1.0, 2.5, -7.0]
    rows = [(rng.choice(["normal", "dos", "probe", None]), rng.choice(values), rng.choice(values[:2] + [5.0]), NAN) for _ in range(200)]
    df = spark.createDataFrame(rows, "family string, a double, b double, c double")
    found = separation(df, {c: F.col(c) for c in "abc"}, F.col("family"), ["dos", "probe", "u2r"]).collect()
    want = {}
    for i, attribute in enumerate("abc", 1):
        of = lambda f: [r[i] for r in rows if r[0] == f and r[i] is not None and not math.isnan(r[i])]
        for family in ("dos", "probe", "u2r"):
            pairs = [(x > y) + (x == y) / 2 for x, y in product(of(family), of("normal"))]
            if pairs:
                want[attribute, family] = sum(pairs) / len(pairs)
    assert {(r.attribute, r.family): r.separation for r in found} == pytest.approx(want)
    assert want["b", "dos"] == 0.5


def test_separation_job_counts_copies_once(spark, tmp_path, capsys):
    rows = [(1, "normal", 5, 0.0), (2, " Normal.", 9, NAN), (3, "smurf", 7, -0.0), (4, "neptune", 9, NAN), (5, None, 100, 1.0)]
    df = spark.createDataFrame(rows + rows[3:], "conn_id long, label string, src_bytes long, duration double")
    df.write.parquet(f"{tmp_path}/conn_log.parquet")
    found = profile_jobs.attribute_separation(spark, str(tmp_path))
    assert {(r.attribute, r.family): r.separation for r in found.collect()} == {("src_bytes", "dos"): 0.625, ("duration", "dos"): 0.5}
    dedupe(df).explain()
    assert "first(" not in capsys.readouterr().out  # its buffers would shuffle a flag with every attribute


def test_thresholds_keep_the_budget(spark):
    rng = random.Random(4)
    scores = [None, NAN, *[x / 8 for x in range(-8, 9)]]
    rows = [("one", rng.choice(scores), rng.random() < 0.3) for _ in range(400)] + [("two", 1.0, False), ("two", 0.5, True), ("four", NAN, False)]
    df = spark.createDataFrame(rows, "detector string, score double, actual boolean")
    budgets, detectors = [0, 20, 100, 1000], ["one", "two", "three", "four"]
    found = alarm_outcomes(df, alarm_thresholds(df, detectors, budgets)).collect()
    assert len(found) == len(budgets) * len(detectors)
    for r in found:
        own = [(s, actual) for d, s, actual in rows if d == r.detector]
        usable = sorted({s for s, _ in own if s is not None and not math.isnan(s)})
        alarms = lambda t, kind: sum(actual == kind and s is not None and s >= t for s, actual in own)
        normals = sum(not actual for _, actual in own)
        kept = [t for t in usable if 1000 * alarms(t, False) <= r.budget * normals]
        assert r.threshold == (min(kept) if kept else None)
        hits = (alarms(r.threshold, True), alarms(r.threshold, False)) if kept else (0, 0)
        assert (r.tp, r.fp, r.tn, r.fn) == (*hits, normals - hits[1], len(own) - normals - hits[0])


def test_threshold_job_agrees_with_the_network_scores(spark, sf0001):
    found = mlp_jobs.alarm_thresholds(spark, sf0001).orderBy("detector", "budget").collect()
    labelled = spark.read.parquet(f"{sf0001}/holdout_log.parquet").filter("label is not null").count()
    assert [(r.detector, r.budget) for r in found] == [(d, b) for d in ("bayes", "network") for b in (1, 10, 50)]
    assert all(r.tp + r.fp + r.tn + r.fn == labelled for r in found)
    for a, b in zip(found, found[1:]):
        assert a.detector != b.detector or (a.threshold is None or b.threshold <= a.threshold) and b.tp >= a.tp
    unlabelled = {r.conn_id for r in spark.read.parquet(f"{sf0001}/holdout_log.parquet").filter("label is null").collect()}
    scores = [r.probability for r in mlp_jobs.mlp_score(spark, sf0001).collect() if r.conn_id not in unlabelled]
    loosest = found[-1]
    assert loosest.tp + loosest.fp == sum(round(p, 9) >= loosest.threshold for p in scores)


def test_proposed_rules_are_the_simplest(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        a, b, c, d = rng.choice("xyz"), rng.choice(["u", "v", None]), rng.choice("pq"), rng.choice("mnmm")
        odds = 1.0 if a == "x" and b == "u" else 0.97 if (b, c, d) == ("v", "p", "n") else 0.1
        rows.append((rng.random() < odds, a, b, c, d))
    rows.append((None, "x", "u", "p", "m"))
    df = spark.createDataFrame(rows, "attack boolean, a string, b string, c string, d string")
    found = rule_candidates(df, F.col("attack"), {n: F.col(n) for n in "abcd"})
    attacks, good = sum(r[0] is True for r in rows), {}
    for size in (1, 2, 3):
        for names in combinations(range(1, 5), size):
            for values in {tuple(r[i] for i in names) for r in rows}:
                parts = frozenset(zip(names, values))
                own = [r[0] for r in rows if r[0] is not None and all(r[i] == v for i, v in parts)]
                if None not in values and sum(own) >= 0.05 * attacks and sum(own) >= 0.9 * len(own) and not any(p < parts for p in good):
                    good[parts] = (sum(own), len(own) - sum(own))
    want = {" AND ".join(f"{' abcd'[i]}={v}" for i, v in sorted(p)): n for p, n in good.items()}
    assert {r.condition: (r.attacks, r.normals) for r in found.collect()} == want and "a=x AND b=u" in want
    assert rule_candidates(df.filter("not attack"), F.col("attack"), {"a": F.col("a")}).count() == 0
    assert rule_candidates(df.filter("false"), F.col("attack"), {"a": F.col("a")}).count() == 0
