"""Mixing sources to target weights along a curriculum, in Spark's own functions.

Each source has a weight, which sets its share of the mix, and a schedule of
weights over training time, which says when that share is wanted. The integral
of the schedule is the source's cumulative demand. A document's words follow
those of its source's earlier documents, in an order drawn by hash, and the
time at which the demand reaches them is the document's training position.
Sorting by position gives the mix: at any time it holds each source in the
proportion then scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import Scratch

#: A source's documents are drawn in this many parts, so that no task holds a whole source.
PARTS_BITS = 12


def demand_of(schedule: Column) -> Column:
    """The stretches between a schedule's weights: time from and to, share of all demand from and to, weight from and to."""
    steps = F.size(schedule) - 1
    areas = F.transform(F.sequence(F.lit(0), steps - 1), lambda i: F.get(schedule, i) + F.get(schedule, i + 1))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    return F.transform(areas, lambda a, i: F.struct(
        (i / steps).alias("start"), ((i + 1) / steps).alias("end"),
        (total(F.slice(areas, 1, i)) / total(areas)).alias("low"), (total(F.slice(areas, 1, i + 1)) / total(areas)).alias("high"),
        F.get(schedule, i).alias("a"), F.get(schedule, i + 1).alias("b")))


def time_of(share: Column, stretches: Column) -> Column:
    """The training time, 0 to 1, at which the demand reaches a share of its total: the inverse of the integral."""
    inside = F.filter(stretches, lambda s: (s["low"] <= share) & (share < s["high"]))
    # the integral of a weight that runs from a to b is a parabola; this is its root
    part = lambda s: (share - s["low"]) / (s["high"] - s["low"])
    root = lambda s: part(s) * (s["a"] + s["b"]) / (s["a"] + F.sqrt(s["a"] * s["a"] + (s["b"] * s["b"] - s["a"] * s["a"]) * part(s)))
    found = F.transform(inside, lambda s: s["start"] + (s["end"] - s["start"]) * F.when(part(s) > 0, root(s)).otherwise(0.0))
    return F.coalesce(F.get(found, 0), F.lit(1.0))


def with_targets(sources: DataFrame, amount: float, most: float) -> DataFrame:
    """Sources (source_size, weight) with `target`, their share of `amount` times all sizes by weight.

    A target stops at `most` times its source's size. What the others then get
    per unit of weight grows until no target is above its limit; each step
    settles one source at least.
    """
    limit = most * F.col("source_size")
    wanted = amount * (sources.agg(F.sum("source_size")).head()[0] or 0)
    level = 0.0
    while True:
        full = limit <= level * F.col("weight")
        left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).head()
        new = (wanted - (left[0] or 0.0)) / left[1] if left[1] else level
        if new <= level:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = new


def mix_sources(docs: DataFrame, weights: DataFrame, amount: float = 1.5, most: float = 2.0, size: Column | None = None,
                doc_id: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Id, size, source_size, target, taken and copies of every document.

    `weights` gives each source's weight and its schedule, two weights or more
    at equal steps of training time; a source that it lacks isn't mixed in.
    The mix is `amount` times all sizes, and `most` times its own size is the
    most that a source gives. `copies` lists each time that the mix takes the
    document: words taken and position (0 to 1). The copy at which a source reaches its
    target is cut there, so a source's words come to its target, rounded down.

    `size` is by default the number of words between ASCII white space in
    column `text`; null counts as 0, and such documents are never taken. A null
    source is a source, and rows without an id are documents like others.
    Equal rows are taken one after the other. The order of drawing depends on
    `seed` and the ids only, so that another run gives the same mix.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    size = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")) if size is None else size
    draw = F.xxhash64(F.col(f"`{doc_id}`"), F.lit(seed))
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{source}`").alias("source"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), draw.alias("draw"))
    rows = scratch.materialize(rows.withColumn("part", F.shiftright("draw", 64 - PARTS_BITS)))

    group = Window.partitionBy("source")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("n")).select(
        "source", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(group).alias("source_size"))
    parts = scratch.materialize(parts)
    given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"), demand_of(F.col("schedule").cast("array<double>")).alias("stretches"))
    sources = parts.select("source", "source_size").distinct().join(given, F.col("source").eqNullSafe(F.col("of")), "left")
    sources = with_targets(scratch.materialize(sources.withColumn("weight", F.coalesce("weight", F.lit(0.0)))), amount, most)
    parts = parts.join(sources.select(F.col("source").alias("of"), "target", "stretches"), F.col("source").eqNullSafe(F.col("of")))
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("of_part"), "before", "source_size", "target", "stretches")

    drawn = Window.partitionBy("source", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(drawn), F.lit(0)))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    start = lambda i: i * F.col("source_size") + F.col("before") + F.col("start")
    copies = F.transform(F.sequence(F.lit(0), F.lit(-int(-most // 1) - 1)), lambda i: F.struct(
        F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start(i))).cast("bigint").alias("words"),
        time_of(F.try_divide(start(i), F.col("target")), F.col("stretches")).alias("position")))
    mixed = rows.withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda n, c: n + c["words"])
    return mixed.select(F.col("id").alias(doc_id), "size", "source_size", "target", taken.alias("taken"), "copies")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row for each time that a document is taken, sorted by position across all partitions."""
    rest = [c for c in mixed.columns if c != "copies"]
    return mixed.select(*[F.col(f"`{c}`") for c in rest], F.inline("copies")).orderBy("position", *[F.col(f"`{c}`") for c in rest])
