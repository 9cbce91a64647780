"""Naive Bayes day by day: each day is predicted by a model of earlier days only.

Rows are counted once per day, class and evidence. A value's counts before a
day are sums over the days of that value, and so are the class sizes, so no
model is fitted, written or joined once per day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.features import CATEGORICAL_FEATURES, feature_value
from flowsentry.session import Scratch

CLASSES = ["normal", "attack"]


def _before(window: Window, days: int | None) -> Window:
    return window.orderBy("_day").rangeBetween(Window.unboundedPreceding if days is None else -days, -1)


def _domains(daily: DataFrame, targets: DataFrame, days: int | None, name: str) -> DataFrame:
    """Per target day, the distinct values of each feature on the days before it, as columns `name`_<feature>.

    A value counts from the day after it occurs until it occurs again or is too
    old; the starts and ends of these spans are summed up over time.
    """
    again = F.lead("_day").over(Window.partitionBy("feature", "value").orderBy("_day"))
    last = again if days is None else F.least(again, F.col("_day") + days)
    spans = daily.filter(F.col("value").isNotNull()).select("feature", (F.col("_day") + 1).alias("_from"), (last + 1).alias("_to"))
    steps = spans.select("feature", F.inline(F.array(F.struct(F.col("_from").alias("_day"), F.lit(1).alias("_step")),
                                                     F.struct(F.col("_to").alias("_day"), F.lit(-1).alias("_step")))))
    asked = targets.select(F.explode(F.array(*[F.lit(f) for f in CATEGORICAL_FEATURES])).alias("feature"), "_day", F.lit(0).alias("_step"))
    sums = steps.filter(F.col("_day").isNotNull()).unionByName(asked).groupBy("feature", "_day").agg(F.sum("_step").alias("_step"))
    known = sums.withColumn("_known", F.sum("_step").over(Window.partitionBy("feature").orderBy("_day")))
    return known.groupBy("_day").agg(*[F.max(F.when(F.col("feature") == f, F.col("_known"))).alias(f"{name}_{f}") for f in CATEGORICAL_FEATURES])


def daily_backtest(rows: DataFrame, day: Column, cls: Column, histories: Mapping[str, int | None]) -> DataFrame:
    """Per day and history: training records, confusion counts (attack positive) and F1.

    `histories` names how many calendar days before a day its model learns
    from; None takes all. `cls` is 'attack' or 'normal'. Rows without a day or
    class are left out, and so are days with nothing to learn from. Scores and
    ties are those of `operators.bayes`.
    """
    scratch, features = Scratch(rows.sparkSession, "backtest"), CATEGORICAL_FEATURES
    evidence = rows.select(F.unix_date(day).alias("_day"), cls.alias("_cls"), *[feature_value(f).alias(f) for f in features])
    seen = scratch.materialize(evidence.dropna(subset=["_day", "_cls"]).groupBy("_day", "_cls", *features).agg(F.count(F.lit(1)).alias("_n")))
    per_class = [F.sum(F.when(F.col("_cls") == c, F.col("_n")).otherwise(0)).alias(f"_{c}") for c in CLASSES]
    daily = scratch.materialize(seen.unpivot(["_day", "_cls", "_n"], features, "feature", "value").groupBy("_day", "feature", "value").agg(*per_class))

    def sums(window: Window) -> list[Column]:
        return [F.coalesce(F.sum(f"_{c}").over(_before(window, days)), F.lit(0)).alias(f"{h}_{c}") for h, days in histories.items() for c in CLASSES]

    # one row per day, so its running sums fit one task
    sizes = seen.groupBy("_day").agg(*per_class).select("_day", *sums(Window.partitionBy(F.lit(0))))
    for h, days in histories.items():
        sizes = sizes.join(_domains(daily, seen.select("_day").distinct(), days, h), "_day")
    scored = seen.join(F.broadcast(scratch.materialize(sizes)), "_day")
    counts = daily.select("_day", "feature", "value", *sums(Window.partitionBy("feature", "value")))
    for f in features:
        own = counts.filter(F.col("feature") == f).select("_day", F.col("value").alias(f), *[F.col(f"{h}_{c}").alias(f"{h}_{c}_{f}") for h in histories for c in CLASSES])
        scored = scored.join(own, ["_day", f], "left")

    def predicted(h: str) -> Column:
        size, score = {c: F.col(f"{h}_{c}") for c in CLASSES}, {}
        for c in CLASSES:
            score[c] = F.log(size[c] / (size["normal"] + size["attack"]))
            for f in features:
                score[c] += F.log((F.coalesce(f"{h}_{c}_{f}", F.lit(0)) + F.lit(1.0)) / (size[c] + F.col(f"{h}_{f}")))
        return (size["attack"] > 0) & ((size["normal"] == 0) | (score["attack"] > score["normal"]))

    tried = F.array(*[F.struct(F.lit(h).alias("history"), (F.col(f"{h}_normal") + F.col(f"{h}_attack")).alias("train_records"),
                               F.when(F.col(f"{h}_normal") + F.col(f"{h}_attack") > 0, predicted(h)).alias("_hit")) for h in histories])
    results = scored.select("_day", "_n", (F.col("_cls") == "attack").alias("_attack"), F.inline(tried)).filter("train_records > 0")
    total = lambda which: F.sum(F.when(which, F.col("_n")).otherwise(0))
    hit, attack = F.col("_hit"), F.col("_attack")
    counted = results.groupBy("_day", "history", "train_records").agg(
        total(hit & attack).alias("tp"), total(hit & ~attack).alias("fp"), total(~hit & ~attack).alias("tn"), total(~hit & attack).alias("fn"))
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    return counted.select(F.date_from_unix_date("_day").alias("day"), "history", "train_records", "tp", "fp", "tn", "fn", f1.alias("f1"))
