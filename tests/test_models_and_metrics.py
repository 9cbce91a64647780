"""Naive Bayes on a hand-made table, metrics, the exact split and rules with NaN."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowsentry.functions.features import bucketize_rate
from flowsentry.functions.labels import attack_class, attack_family, clean_label, is_attack
from flowsentry.operators import bayes as B
from flowsentry.operators import rules as R
from flowsentry.operators.evaluation import classification_metrics
from flowsentry.operators.split import train_test_split

NB_SCHEMA = "protocol_type string, service string, flag string, same_srv_rate double, label string"


def test_bayes_scores(spark):
    train = spark.createDataFrame([("tcp", "http", "SF", 1.0, "normal"), ("tcp", "http", "SF", 1.0, "normal"),
                                   ("tcp", "private", "S0", 0.1, "neptune")], NB_SCHEMA)
    model = B.NaiveBayesModel(B.fit_counts(train, attack_class("label")))
    assert model.domains == {"protocol_type": 1, "service": 2, "flag": 2, "same_srv_rate": 2}
    test = spark.createDataFrame([(0, "tcp", "http", "SF", 1.0), (1, "tcp", "private", "S0", 0.1),
                                  (2, "udp", "dns", "REJ", 0.5)],
                                 "id int, protocol_type string, service string, flag string, same_srv_rate double")
    scores = {(r.id, r.cls): math.exp(r.score) for r in model.log_scores(test, ["id"]).collect()}
    assert scores[(0, "normal")] == pytest.approx(9 / 32) and scores[(0, "attack")] == pytest.approx(1 / 81)
    assert scores[(1, "normal")] == pytest.approx(1 / 96) and scores[(1, "attack")] == pytest.approx(8 / 81)
    assert scores[(2, "normal")] == pytest.approx(1 / 288) and scores[(2, "attack")] == pytest.approx(1 / 162)
    preds = {r.id: r.predicted for r in model.predict(test).collect()}
    assert preds == {0: "normal", 1: "attack", 2: "attack"}


def test_scores_of_unseen_nan_and_null_values(spark):
    train = spark.createDataFrame([("tcp", "http", "SF", 1.0, "normal"), ("tcp", "http", "SF", 0.5, "normal"),
                                   ("udp", "private", "S0", 0.1, "neptune"), ("icmp", "ecr_i", "SF", None, "smurf")],
                                  NB_SCHEMA)
    counts = B.fit_counts(train, attack_class("label"))
    test = spark.createDataFrame([(0, "tcp", "http", "SF", 1.0), (1, "udp", "private", "S0", 0.1),
                                  (2, "udp", "dns", "REJ", float("nan")), (3, None, "http", None, None)],
                                 "id int, protocol_type string, service string, flag string, same_srv_rate double")
    n = {(r.cls, r.feature, r.value): r.n for r in counts.collect() if r.value is not None}
    domain = {f: len({v for _, g, v in n if g == f}) for f in B.CATEGORICAL_FEATURES}
    values = test.select("id", *[B.feature_value(f).alias(f) for f in B.CATEGORICAL_FEATURES]).collect()
    want = {(r.id, c): math.log(0.5) + sum(math.log((n.get((c, f, r[f]), 0) + 1) / (2 + domain[f])) for f in B.CATEGORICAL_FEATURES)
            for r in values for c in ("normal", "attack")}
    got = {(r.id, r.cls): r.score for r in B.NaiveBayesModel(counts).log_scores(test, ["id"]).collect()}
    assert got == pytest.approx(want) and len(got) == 8


def test_bayes_tie_goes_to_normal(spark):
    train = spark.createDataFrame([("tcp", "http", "SF", 1.0, "normal"), ("tcp", "private", "S0", 0.1, "neptune")],
                                  NB_SCHEMA)
    model = B.NaiveBayesModel(B.fit_counts(train, attack_class("label")))
    test = spark.createDataFrame([("udp", "dns", "REJ", 0.5)], "protocol_type string, service string, flag string, same_srv_rate double")
    assert model.predict(test).first().predicted == "normal"


def test_update_equals_one_fit(spark):
    rows = [("tcp", "http", "SF", 1.0, "normal"), ("udp", "dns", "SF", 0.2, "smurf"), ("tcp", "ftp", "S0", 0.5, "normal")]
    a = spark.createDataFrame(rows[:1], NB_SCHEMA)
    b = spark.createDataFrame(rows[1:], NB_SCHEMA)
    both = spark.createDataFrame(rows, NB_SCHEMA)
    updated = B.update(B.fit_counts(a, attack_class("label")), B.fit_counts(b, attack_class("label")))
    once = B.fit_counts(both, attack_class("label"))
    assert sorted(updated.collect()) == sorted(once.collect())


def test_rate_buckets(spark):
    df = spark.createDataFrame([(0.32,), (0.33,), (0.65,), (0.66,), (float("nan"),), (None,)], "r double")
    assert [r.b for r in df.select(bucketize_rate("r").alias("b")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", None]


def test_labels(spark):
    # Made-up label spellings as a capture might carry them.
    df = spark.createDataFrame([(" Normal. ",), ("normal..",), ("NEPTUNE",), ("mscan",), ("zzz",), (None,)], "label string")
    got = df.select(clean_label("label").alias("c"), is_attack("label").alias("a"), attack_family("label").alias("f")).collect()
    assert [(r.c, r.a, r.f) for r in got] == [("Normal", False, "normal"), ("normal.", True, "unknown"),
                                              ("NEPTUNE", True, "dos"), ("mscan", True, "probe"),
                                              ("zzz", True, "unknown"), (None, None, None)]


def test_metrics(spark):
    rows = [(True, True)] * 3 + [(True, False)] + [(False, False)] * 4 + [(False, True)] * 2 + [(True, None)]
    m = classification_metrics(spark.createDataFrame(rows, "p boolean, a boolean"), "p", "a").collect()[0]
    assert (m.tp, m.fp, m.tn, m.fn) == (3, 1, 4, 2)
    assert (m.precision, m.recall, m.accuracy, m.specificity) == pytest.approx((0.75, 0.6, 0.7, 0.8))
    assert m.f1 == pytest.approx(2 / 3)
    empty = classification_metrics(spark.createDataFrame([], "p boolean, a boolean"), "p", "a").collect()[0]
    assert (empty.precision, empty.recall, empty.f1, empty.accuracy, empty.specificity) == (0.0, 0.0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("prefix_len", [1, 4])
def test_split_is_exact(spark, prefix_len):
    import hashlib
    ids = list(range(1, 1003)) + [5, 5]
    df = spark.createDataFrame([(i,) for i in ids], "conn_id long")
    got = sorted((r.conn_id, r.part) for r in train_test_split(df, prefix_len=prefix_len).collect())
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    cut = len(ids) * 4 // 5
    want = sorted([(i, "train") for i in order[:cut]] + [(i, "test") for i in order[cut:]])
    assert got == want


@pytest.mark.parametrize("max_rank_rows", [1, 2, 50])
def test_split_is_exact_when_blocks_are_refined(spark, max_rank_rows):
    import hashlib
    base = list(range(1, 41))
    order = sorted(base, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    # Three copies of the id that lands on the cut, so the cut falls among them.
    n = len(base) + 2
    at_cut = order[n * 4 // 5 - 2]
    ids = base + [at_cut, at_cut]
    df = spark.createDataFrame([(i,) for i in ids], "conn_id long")
    got = train_test_split(df, prefix_len=1, max_rank_rows=max_rank_rows).collect()
    full = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    cut = len(ids) * 4 // 5
    want = sorted([(i, "train") for i in full[:cut]] + [(i, "test") for i in full[cut:]])
    assert sorted((r.conn_id, r.part) for r in got) == want
    assert sum(r.part == "train" for r in got) == cut


def test_rules_treat_nan_and_null_as_no_match(spark):
    df = spark.createDataFrame([("S0", 60, float("nan")), ("S0", 60, 0.9), ("S0", None, 0.9), ("s0", 60, 0.9)],
                               "flag string, count int, serror_rate double")
    rule = R.syn_flood()
    assert [r.m for r in df.select(rule.matches().alias("m")).collect()] == [False, True, False, False]
    neg = rule.negate()
    assert df.filter(neg.matches()).count() + df.filter(rule.matches()).count() == df.count()
    both = rule.and_(R.Rule("X", "x", F.col("count") > 10, "CRITICAL"))
    assert both.id == "R01_SYN_FLOOD_AND_X" and both.severity == "CRITICAL"


def test_default_rule_set_order_and_severity(spark):
    # A made-up row matching brute force, root compromise and guest access.
    df = spark.createDataFrame([("tcp", "ftp", "SF", 10, 0.0, 0.0, 0.0, 5, True, 1, True, 1, 0, 0, 1)],
                               "protocol_type string, service string, flag string, count int, serror_rate double, "
                               "diff_srv_rate double, same_srv_rate double, num_failed_logins int, root_shell boolean, "
                               "num_root int, logged_in boolean, srv_count int, num_file_creations int, hot int, "
                               "guest int")
    df = df.withColumn("is_guest_login", F.col("guest") == 1)
    out = R.RuleSet().evaluate(df).collect()[0]
    assert out.triggered == ["R03_BRUTE_FORCE_LOGIN", "R04_ROOT_COMPROMISE", "R06_GUEST_SENSITIVE_SERVICE"]
    assert out.max_severity == "CRITICAL" and out.n_rules == 3
