"""Categorical Naive Bayes as count tables.

The model is one long table ``(cls, feature, value, n)``; class sizes and
feature domains derive from it. Fitting is one grouped count over the
unpivoted evidence, so updating a model is a union and a sum.

Scoring, for every class c seen in training:

    score(c) = ln(N_c / N) + sum_f ln((n[c, f, x_f] + 1) / (N_c + D_f))

with N_c the class's rows, N all rows and D_f the distinct training values of
feature f over all classes. An unseen value counts 0 and does not enlarge
D_f. The model's likelihood tables are small (classes x distinct values).
They are joined by value, and Spark broadcasts those that are small enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.features import CATEGORICAL_FEATURES, feature_value

TIE_WINNER = "normal"


def fit_counts(df: DataFrame, cls: Column, features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Counts per (cls, feature, value) over rows with a known class."""
    wide = df.select(cls.alias("cls"), *[feature_value(f).alias(f) for f in features]).filter(F.col("cls").isNotNull())
    long = wide.unpivot(["cls"], features, "feature", "value")
    return long.groupBy("cls", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def update(model: DataFrame, more: DataFrame) -> DataFrame:
    """Add the counts of a further training run to a model."""
    cols = ["cls", "feature", "value", "n"]
    return (model.select(*cols).unionByName(more.select(*cols))
            .groupBy("cls", "feature", "value").agg(F.sum("n").cast("long").alias("n")))


def class_rows(model: DataFrame, anchor_feature: str = CATEGORICAL_FEATURES[0]) -> DataFrame:
    """N_c per class: the counts of one feature summed per class."""
    return (model.filter(F.col("feature") == anchor_feature).groupBy("cls")
            .agg(F.sum("n").cast("long").alias("class_rows")))


def domains(model: DataFrame) -> DataFrame:
    """D_f per feature: distinct values seen over all classes."""
    return model.groupBy("feature").agg(F.count_distinct("value").alias("domain"))


def describe(model: DataFrame, anchor_feature: str = CATEGORICAL_FEATURES[0]) -> DataFrame:
    """The model with class_rows and domain on every row."""
    with_classes = model.join(F.broadcast(class_rows(model, anchor_feature)), "cls")
    return with_classes.join(F.broadcast(domains(model)), "feature").select(
        "cls", "feature", "value", "n", "class_rows", "domain")


class NaiveBayesModel:
    """Scoring side of a count model. Class sizes and domains are a few
    numbers per class and feature, so they are collected once."""

    def __init__(self, counts: DataFrame, features: list[str] = CATEGORICAL_FEATURES,
                 anchor_feature: str | None = None) -> None:
        self.counts = counts.select("cls", "feature", "value", "n")
        self.features = list(features)
        anchor = anchor_feature or self.features[0]
        stats = (class_rows(self.counts, anchor).select(F.lit("class").alias("kind"), F.col("cls").alias("name"),
                                                        F.col("class_rows").alias("size"))
                 .unionByName(domains(self.counts).select(F.lit("feature").alias("kind"), F.col("feature").alias("name"),
                                                          F.col("domain").cast("long").alias("size")))
                 .collect())
        self.class_rows = {r["name"]: r["size"] for r in stats if r["kind"] == "class"}
        self.domains = {r["name"]: r["size"] for r in stats if r["kind"] == "feature"}
        # 'normal' first, then the rest by name: the order in which ties are won.
        self.classes = sorted(self.class_rows, key=lambda c: (c != TIE_WINNER, c))
        self.total = sum(self.class_rows.values())

    def _unseen(self, cls: str, feature: str) -> float:
        return math.log(1.0 / (self.class_rows[cls] + self.domains.get(feature, 0)))

    def _prior(self, cls: str) -> float:
        return math.log(self.class_rows[cls] / self.total)

    def likelihoods(self, feature: str) -> DataFrame:
        """(value, ll_<class>...) for one feature; missing classes give null."""
        spark = self.counts.sparkSession
        n_c = spark.createDataFrame(list(self.class_rows.items()), "cls string, class_rows long")
        d_f = self.domains.get(feature, 0)
        rows = (self.counts.filter(F.col("feature") == feature).join(F.broadcast(n_c), "cls")
                .withColumn("ll", F.log((F.col("n") + F.lit(1.0)) / (F.col("class_rows") + F.lit(d_f)))))
        return rows.groupBy("value").agg(
            *[F.max(F.when(F.col("cls") == c, F.col("ll"))).alias(f"_ll{i}") for i, c in enumerate(self.classes)])

    def score_columns(self, df: DataFrame) -> DataFrame:
        """``df`` with one ``_score<i>`` column per class (in ``self.classes`` order).

        Each feature's likelihoods are joined by value; Spark broadcasts the
        tables that are small enough.
        """
        out = df
        for j, f in enumerate(self.features):
            table = self.likelihoods(f).select(F.col("value").alias(f"_v{j}"),
                                               *[F.col(f"_ll{i}").alias(f"_f{j}_ll{i}") for i in range(len(self.classes))])
            out = out.withColumn(f"_v{j}", feature_value(f)).join(table, [f"_v{j}"], "left")
        for i, c in enumerate(self.classes):
            total = F.lit(self._prior(c))
            for j, f in enumerate(self.features):
                total = total + F.coalesce(F.col(f"_f{j}_ll{i}"), F.lit(self._unseen(c, f)))
            out = out.withColumn(f"_score{i}", total)
        own = [f"_v{j}" for j in range(len(self.features))]
        return out.drop(*own, *[f"_f{j}_ll{i}" for j in range(len(self.features)) for i in range(len(self.classes))])

    def log_scores(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Long form: one row per input row and class with its score."""
        scored = self.score_columns(df)
        if not self.classes:
            return scored.select(*keep, F.lit(None).cast("string").alias("cls"), F.lit(None).cast("double").alias("score")).limit(0)
        pairs = F.array(*[F.struct(F.lit(c).alias("cls"), F.col(f"_score{i}").alias("score"))
                          for i, c in enumerate(self.classes)])
        return scored.select(*keep, F.inline(pairs))

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """``df`` with the class of highest score; ties go to 'normal'; null
        when the model has no classes."""
        if not self.classes:
            return df.withColumn(name, F.lit(None).cast("string"))
        scored = self.score_columns(df)
        n = len(self.classes)
        best = F.array_max(F.array(*[F.struct(F.col(f"_score{i}").alias("s"), F.lit(n - i).alias("p"),
                                              F.lit(c).alias("c")) for i, c in enumerate(self.classes)]))
        return scored.withColumn(name, best.getField("c")).drop(*[f"_score{i}" for i in range(n)])
