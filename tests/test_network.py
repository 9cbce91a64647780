"""Network math: a hand-computed step, a gradient check, scoring forms, training."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowsentry.operators import mlp as M


def tiny():
    return M.Network([M.Layer("relu", np.array([[1.0, 1.0]]), np.array([0.0])),
                      M.Layer("sigmoid", np.array([[1.0]]), np.array([-1.0]))])


def test_hand_computed_step():
    net = tiny()
    loss = net.train_step(np.array([1.0, 0.0]), 1.0, 0.1)
    assert loss == pytest.approx(math.log(2.0))
    assert net.layers[1].weights[0, 0] == pytest.approx(1.05)
    assert net.layers[1].bias[0] == pytest.approx(-0.95)
    assert net.layers[0].weights[0].tolist() == pytest.approx([1.05, 1.0])
    assert net.layers[0].bias[0] == pytest.approx(0.05)


def test_half_is_not_an_attack(spark):
    df = spark.createDataFrame([([1.0, 0.0],)], "features array<double>")
    for method in ["pandas", "expression"]:
        row = M.score(df, tiny(), method=method).select("probability", M.is_attack().alias("a")).collect()[0]
        assert row.probability == pytest.approx(0.5) and row.a is False


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = M.Network.initial([4, 3, 1], ["relu", "sigmoid"], seed=1)
    x, y, lr = rng.uniform(0.1, 1.0, 4), 1.0, 1e-3

    def loss_of(n):
        return M.row_loss(float(n.forward(x)[-1][0]), y)

    before = net.flat()
    stepped = net.copy()
    stepped.train_step(x, y, lr)
    analytic = (before - stepped.flat()) / lr
    numeric = np.zeros_like(before)
    for i in range(len(before)):
        for sign in (1, -1):
            p = before.copy()
            p[i] += sign * 1e-6
            numeric[i] += sign * loss_of(net.with_flat(p)) / 2e-6
    assert np.allclose(analytic, numeric, atol=1e-5)


def test_forms_agree_and_nan_propagates(spark):
    net = M.Network.initial([22, 12, 1], ["relu", "sigmoid"], seed=3)
    rng = np.random.default_rng(1)
    rows = [(i, rng.uniform(0, 1, 22).tolist()) for i in range(50)]
    rows.append((99, [float("nan")] + [0.5] * 21))
    df = spark.createDataFrame(rows, "id long, features array<double>")
    a = {r.id: r.probability for r in M.score(df, net, method="pandas").collect()}
    b = {r.id: r.probability for r in M.score(df, net, method="expression").collect()}
    local = net.predict_batch(np.array([f for _, f in rows]))
    for (i, _), p in zip(rows, local):
        if i == 99:
            assert math.isnan(a[i]) and math.isnan(b[i])
        else:
            assert a[i] == pytest.approx(p, abs=1e-12) and b[i] == pytest.approx(p, abs=1e-12)


def test_log_loss_clips(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.5, 0.0), (float("nan"), 1.0), (0.3, None)],
                               "probability double, target double")
    row = M.log_loss(df).collect()[0]
    want = (-math.log(1 - 1e-12) - math.log(1e-12) - math.log(0.5)) / 3
    assert row.rows == 3 and row.loss == pytest.approx(want)


def test_training_lowers_the_loss(spark):
    rng = np.random.default_rng(2)
    xs = rng.uniform(0, 1, size=(400, 22))
    ys = (xs[:, 4] + xs[:, 9] > 1.0).astype(float)
    df = spark.createDataFrame([(i, x.tolist(), float(y)) for i, (x, y) in enumerate(zip(xs, ys))],
                               "conn_id long, features array<double>, target double")
    net, losses = M.fit(df, epochs=5, lr=0.05, shards=3)
    assert [e for e, _ in losses] == [1, 2, 3, 4, 5]
    assert all(math.isfinite(l) and l > 0 for _, l in losses)
    assert losses[-1][1] < losses[0][1]


def test_one_shard_is_sequential_sgd(spark):
    rows = [(i, [float(i % 3), float(i % 2)], float(i % 2)) for i in range(12)]
    df = spark.createDataFrame(rows, "conn_id long, features array<double>, target double")
    start = tiny()
    trained, loss, n = M.train_epoch(df, start, 0.1, 42, 1, n_shards=1)
    order = sorted(rows, key=lambda r: (_xx(42, 1, r[0]), r[0]))
    local, total = start.copy(), 0.0
    for _, f, y in order:
        total += local.train_step(np.array(f), y, 0.1)
    assert n == 12 and loss == pytest.approx(total / 12)
    assert np.allclose(trained.flat(), local.flat())


def _xx(seed, epoch, key):
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F
    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.xxhash64(F.lit(seed), F.lit(epoch), F.lit(key).cast("long"))).first()[0]


def test_epochs_over_sharded_rows_move_no_rows(spark):
    from pyspark.sql import functions as F
    rows = [(i, [float(i % 3), float(i % 2)], float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "conn_id long, features array<double>, target double")
    sharded = M.shard_rows(df, 4, 42).persist()
    try:
        placed = sharded.select("_shard", F.spark_partition_id()).distinct().collect()
        assert len(placed) == len({r[0] for r in placed}) == 4  # each shard lies in one partition
        net, loss, n = M.train_epoch(sharded, tiny(), 0.1, 42, 1, n_shards=4)
        assert n == 40 and math.isfinite(loss)
    finally:
        sharded.unpersist()


def test_holdout_report_learns(spark, sf001):
    from flowsentry.plans.mlp_jobs import mlp_holdout_report
    rows = mlp_holdout_report(spark, sf001).collect()
    losses = [r.loss for r in sorted((r for r in rows if r.kind == "epoch"), key=lambda r: r.epoch)]
    test, = [r for r in rows if r.kind == "test"]
    assert len(losses) == 5 and losses[-1] < losses[0]
    assert test.f1 >= 0.5


@pytest.mark.parametrize("sizes", [[5, 4, 1], [5, 4, 3, 1]])
def test_rows_in_blocks_train_like_single_rows(sizes):
    rng = np.random.default_rng(4)
    x, y = rng.uniform(0, 2, (3 * M.BLOCK + 5, 5)), rng.integers(0, 2, 3 * M.BLOCK + 5).astype(float)
    x[7] = 0.0
    single = M.Network.initial(sizes, ["relu"] * (len(sizes) - 2) + ["sigmoid"])
    block = single.copy()
    loss = sum(single.train_step(row, float(t), 0.1) for row, t in zip(x, y))
    assert block.train_rows(x, y, 0.1) == pytest.approx(loss)
    assert np.allclose(block.flat(), single.flat(), atol=1e-12)


def test_every_shard_has_a_partition_of_its_own(spark):
    from pyspark.sql import functions as F
    sharded = M.shard_rows(spark.range(20000).withColumnRenamed("id", "conn_id"), 12, 42)
    placed = sharded.select("_shard", F.spark_partition_id()).distinct().collect()
    assert len({r[0] for r in placed}) == len({r[1] for r in placed}) == len(placed) == 12


def test_training_rows_are_kept_on_disk(spark, monkeypatch):
    levels = []
    monkeypatch.setattr(M, "train_epoch", lambda rows, net, *_, **__: (levels.append(rows.storageLevel), (net, 1.0, 1))[1])
    M.fit(spark.createDataFrame([(1, [1.0, 0.0], 1.0)], "conn_id long, features array<double>, target double"), (2, 2, 1), epochs=2)
    assert len(levels) == 2 and all(l.useDisk and not l.useMemory for l in levels)


def test_an_epoch_sorts_a_shard_by_its_mixed_order_alone(spark, monkeypatch):
    df = spark.createDataFrame([(i, [float(i % 3), float(i % 2)], float(i % 2)) for i in range(40)], "conn_id long, features array<double>, target double")
    kind, keys = type(df), []
    sort = kind.sortWithinPartitions
    monkeypatch.setattr(kind, "sortWithinPartitions", lambda self, *cols, **how: (keys.append(cols), sort(self, *cols, **how))[1])
    assert M.train_epoch(df, tiny(), 0.1, 42, 1, n_shards=4)[2] == 40
    assert keys == [("_order", "conn_id")]  # a column that is equal in all rows would make every comparison a slow one


def test_training_leaves_out_nan_but_not_null(spark):
    from flowsentry.plans.mlp_jobs import no_nan
    df = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, math.nan]), (3, [None, 1.0]), (4, [None, math.nan])], "id long, features array<double>")
    assert sorted(r.id for r in df.filter(no_nan()).collect()) == [1, 3]
    assert "lambda" not in df.select(no_nan())._jdf.queryExecution().toString()
