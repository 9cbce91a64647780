"""Profiling operators: frequencies, feature-space size, summaries, identity.

All but ``dedupe`` are grouped aggregates with map-side partial aggregation,
so a hot value (one host sending a third of the rows) is combined before the
shuffle and never lands whole on one task. Whole-table totals come from a
scalar subquery, not a window over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.features import CATEGORICAL_FEATURES, feature_value
from flowsentry.functions.labels import FAMILIES, attack_family, clean_label, is_attack
from flowsentry.schema import IDENTITY_COLUMNS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, by: str | Column) -> DataFrame:
    """Rows per value of a column or expression (null is one value): value, n."""
    return df.groupBy(_col(by).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def relative_frequency(df: DataFrame, by: str | Column) -> DataFrame:
    """Each value's share of all rows: value, share."""
    total = df.select(F.count(F.lit(1))).scalar()
    return count_by(df, by).select("value", (F.col("n") / total).alias("share"))


def feature_space_size(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column, plus a '*' row with their product.

    The product is a 64-bit integer; overflow raises an error instead of
    wrapping.
    """
    cols = list(columns)
    if not cols:
        return df.sparkSession.createDataFrame([("*", 1)], "column string, distinct bigint")
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)])
    product = F.lit(1).cast("long")
    for i in range(len(cols)):
        product = product * F.col(f"d{i}")
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("distinct")) for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("*").alias("column"), product.alias("distinct")))
    return counts.select(F.inline(F.array(*rows)))


def dataset_summary(df: DataFrame, label: str = "label") -> DataFrame:
    """Totals, normal and attack counts with percentages, attacks per family."""
    attack = is_attack(label)
    family = attack_family(label)
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(label).isNull()).alias("unlabelled"),
        F.count_if(~attack).alias("normal"),
        F.count_if(attack).alias("attacks"),
        *[F.count_if(attack & (family == F.lit(f))).alias(f) for f in FAMILIES],
    )
    return counts.select("total", "unlabelled", "normal", "attacks", _pct("normal").alias("normal_pct"),
                         _pct("attacks").alias("attack_pct"), *FAMILIES)


def _pct(c: str) -> Column:
    return F.coalesce(F.try_divide(F.lit(100.0) * F.col(c), F.col("total")), F.lit(0.0))


def category_breakdown(df: DataFrame, label: str = "label") -> DataFrame:
    """Attack rows per family and their percentage of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (df.filter(is_attack(label)).groupBy(attack_family(label).alias("family"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("family", "n", (F.lit(100.0) * F.col("n") / total).alias("pct")))


def attack_rate_by(df: DataFrame, by: str, label: str = "label") -> DataFrame:
    """Labelled rows, attacks and attack share per value, most attacked first."""
    return (df.filter(F.col(label).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_attack(label)).alias("attacks"))
            .withColumn("attack_share", F.col("attacks") / F.col("rows"))
            .orderBy(F.desc("attacks"), F.col(by).asc_nulls_first()))


def attack_name(label: str = "label") -> Column:
    """The clean lower-cased attack name of a row (null for normal or unlabelled)."""
    return F.when(is_attack(label), F.lower(clean_label(label)))


def unseen_attack_labels(train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """Attack names of ``test`` absent from ``train``, with test row counts and family."""
    seen = train.select(attack_name(label).alias("label")).filter(F.col("label").isNotNull()).distinct()
    counts = (test.select(attack_name(label).alias("label")).filter(F.col("label").isNotNull())
              .groupBy("label").agg(F.count(F.lit(1)).alias("test_rows")))
    return (counts.join(seen, "label", "left_anti")
            .select("label", "test_rows", attack_family("label").alias("family")))


def dedupe(df: DataFrame, key: str = "conn_id") -> DataFrame:
    """One row per key; copies with the same key are identical, so any is kept.

    A key has few copies. So rows move to the partition of their key as they
    are and are sorted there: combining them before the shuffle would sort
    whole input splits for the few copies that meet in one.
    """
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.repartition(key).withColumn("_copy", copy).filter("_copy = 1").drop("_copy")


def connection_identity(df: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS,
                        id_col: str = "conn_id") -> DataFrame:
    """Rows and distinct ids per identity (nulls equal, NaN equals NaN)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("distinct_ids"))


def approx_distinct(value: str, rsd: float = 0.01) -> Column:
    """HyperLogLog estimate of the distinct non-null values in a group, with a relative standard deviation of at most ``rsd``.

    A sketch takes a few bytes for a few values and grows with them up to a
    fixed size, so that millions of small groups need little memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))  # a sketch takes few types and skips empty texts
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, size))


def approx_distinct_per(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimate of distinct ``value`` per ``key``, at least 1."""
    return df.groupBy(key).agg(F.greatest(approx_distinct(value, rsd), F.lit(1)).cast("long").alias("approx"))


def count_matches(test: DataFrame, train: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS, name: str = "train_matches") -> DataFrame:
    """``test`` with the number of ``train`` rows that are equal to each row in ``columns``.

    Labels are compared in their clean form; null equals null and NaN equals
    NaN. ``train`` is counted first, so a frequent record meets one row.
    """
    value = lambda c: clean_label(c) if c == "label" else F.col(c)
    counted = train.groupBy(*[value(c).alias(f"_{c}") for c in columns]).agg(F.count(F.lit(1)).alias(name))
    same = F.lit(True)
    for c in columns:
        same &= value(c).eqNullSafe(F.col(f"_{c}"))
    return test.join(counted, same, "left").withColumn(name, F.coalesce(name, F.lit(0))).select(*test.columns, name)


def value_drift(test: DataFrame, train: DataFrame, group: Column, name: str, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """How far the values of each feature in each group of ``test`` are from those in all of ``train``.

    ``distance`` is half the sum of the differences between each value's two
    shares, from 0 (the same) to 1 (nothing in common, also if ``train`` is
    empty). ``new_records`` counts rows whose value ``train`` never has.
    """
    shares = lambda rows, keys: rows.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*keys, "feature")))
    long = lambda df, keys: df.select(*keys, *[feature_value(f).alias(f) for f in features]).unpivot([name] if keys else [], list(features), "feature", "value")
    known = shares(long(train, []), []).select(F.col("feature").alias("_feature"), F.col("value").alias("_value"), F.col("share").alias("_share"))
    found = shares(long(test, [group.alias(name)]), [name]).join(known, (F.col("feature") == F.col("_feature")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    was = F.coalesce("_share", F.lit(0.0))
    # values that a group lacks add their whole share of train
    distance = (F.sum(F.abs(F.col("share") - was)) + 1 - F.sum(was)) / 2
    return found.groupBy(name, "feature").agg(F.sum("n").alias("records"), F.greatest(distance, F.lit(0.0)).alias("distance"),
                                              F.coalesce(F.sum(F.when(F.col("_feature").isNull(), F.col("n"))), F.lit(0)).alias("new_records"))
