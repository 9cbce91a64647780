"""Mixes: targets, documents taken and training positions against plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from flowsentry.llm.mixing import mix_sources

from .helpers import rows

WEIGHTS = [("x", 3.0, [1.0, 3.0]), (None, 1.0, [2.0, 0.0, 1.0]), ("small", 2.0, [1.0, 1.0])]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "source string, weight double, schedule array<double>")


def filled(sizes, weight, amount, most):
    """Targets by handing out the excess again and again."""
    wanted, open_, target = amount * sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: wanted * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] >= most * sizes[s]}
        if not over:
            return target | share
        target |= {s: most * sizes[s] for s in over}
        wanted -= sum(target[s] for s in over)
        open_ -= over
    return target


def demand(schedule, time):
    """Share of the demand up to a time, by adding up thin slices."""
    steps, n = len(schedule) - 1, 20_000
    at = lambda t: schedule[min(int(t * steps), steps - 1)] * (1 - (t * steps - min(int(t * steps), steps - 1))) + schedule[min(int(t * steps), steps - 1) + 1] * (t * steps - min(int(t * steps), steps - 1))
    slices = [at((i + 0.5) / n) for i in range(n)]
    return sum(slices[:round(time * n)]) / sum(slices)


def test_sources_reach_their_targets(spark, weights):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), (F.col("id") % 37).cast("int")).alias("text"),
                                    F.when(F.col("id") % 10 < 6, "x").when(F.col("id") % 10 == 6, "small").alias("source"))
    mixed = mix_sources(docs, weights).join(docs, "doc_id").collect()
    sizes, taken = {}, {}
    for r in mixed:
        assert r.size == r.doc_id % 37 and r.taken <= 2 * r.size and r.taken == sum(c.words for c in r.copies)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = filled(sizes, {s: w for s, w, _ in WEIGHTS}, 1.5, 2.0)
    assert want["small"] == 2 * sizes["small"]
    for r in mixed:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source])
    assert all(taken[s] == math.floor(want[s] + 1e-6) for s in sizes)

    # positions follow the schedules
    for source, _, schedule in WEIGHTS:
        copies = sorted((c.position, c.words) for r in mixed if r.source == source for c in r.copies)
        before = 0
        for i, (position, words) in enumerate(copies):
            if i % 200 == 0:
                assert abs(demand(schedule, position) - before / taken[source]) < 0.002
            before += words


def test_a_source_without_a_weight_is_left_out(spark, weights):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "unknown"), (3, None, "x")], "doc_id int, text string, source string")
    assert {r.doc_id: (r.size, r.taken) for r in mix_sources(docs, weights, amount=1.0).collect()} == {1: (3, 5), 2: (2, 0), 3: (0, 0)}
