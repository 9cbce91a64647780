"""How well single numbers tell attacks from normal traffic: attributes by themselves, and detectors' scores.

Both need, for every value that occurs, the number of normal records below it.
Rows are counted per distinct value first, and the running sums go over range
partitions of those counts, so neither a frequent value nor a long list of
values meets one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.operators.evaluation import CONFUSION_COLUMNS, confusion_matrix
from flowsentry.operators.keys import sum_before

NORMAL = "normal"


def usable(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value)


def separation(df: DataFrame, attributes: Mapping[str, Column], family: Column, families: Sequence[str]) -> DataFrame:
    """Per attribute and family, the share of pairs of one record of the family and one normal record in which the
    first has the greater value; equal values count half.

    `family` gives one of `families` or 'normal'; other records are left out. A null or NaN is left out for its
    attribute only. An attribute and family without any pair has no row.
    """
    groups = [NORMAL, *families]
    wide = df.select(family.alias("_family"), *[c.cast("double").alias(a) for a, c in attributes.items()])
    long = wide.unpivot(["_family"], list(attributes), "attribute", "_value").filter(usable("_value"))
    counts = long.groupBy("attribute", "_value").agg(*[F.count_if(F.col("_family") == g).alias(f"_{g}") for g in groups])
    below = sum_before(counts, ["attribute", "_value"], f"_{NORMAL}", "_before")
    # the sums run on from one attribute to the next, so each attribute starts at its smallest sum
    wins = F.col("_before") + F.col(f"_{NORMAL}") / 2
    totals = below.groupBy("attribute").agg(F.min("_before").alias("_start"), *[F.sum(f"_{g}").alias(f"_n_{g}") for g in groups],
                                            *[F.sum(F.col(f"_{f}") * wins).alias(f"_wins_{f}") for f in families])
    pairs = F.array(*[F.struct(F.lit(f).alias("family"), F.col(f"_n_{f}").cast("double").alias("n"), F.col(f"_wins_{f}").alias("wins")) for f in families])
    found = totals.select("attribute", "_start", F.col(f"_n_{NORMAL}").alias("_normals"), F.inline(pairs)).filter("n > 0 AND _normals > 0")
    return found.select("attribute", "family", ((F.col("wins") - F.col("n") * F.col("_start")) / (F.col("n") * F.col("_normals"))).alias("separation"))


def alarm_thresholds(scores: DataFrame, detectors: Sequence[str], budgets: Sequence[int]) -> DataFrame:
    """Per detector and budget, the lowest score that keeps alarms on normal rows within the budget.

    `scores` has detector, score and actual (true for an attack). A budget is a number of alarms per 1,000 normal rows;
    a row raises an alarm if its score is at least the threshold, and never if the score is null or NaN. The threshold
    is a score that occurs, or null if none keeps the budget.
    """
    spark = scores.sparkSession
    wanted = spark.createDataFrame([(d, b) for d in detectors for b in budgets], "detector string, budget int")
    counts = scores.groupBy("detector", "score").agg(F.count_if(~F.col("actual")).alias("_normals"))
    # rows without a usable score come first in the order, so that they count as normal rows but never as alarms
    counts = counts.select("detector", usable("score").alias("_usable"), "score", "_normals")
    below = sum_before(counts, ["detector", "_usable", "score"], "_normals", "_before")
    ends = below.groupBy("detector").agg(F.min("_before").alias("_start"), F.sum("_normals").alias("_all"))
    alarms = F.col("_all") + F.col("_start") - F.col("_before")
    kept = (below.filter("_usable").join(F.broadcast(ends), "detector").join(F.broadcast(wanted), "detector")
            .filter(1000 * alarms <= F.col("budget") * F.col("_all")))
    return wanted.join(kept.groupBy("detector", "budget").agg(F.min("score").alias("threshold")), ["detector", "budget"], "left")


def alarm_outcomes(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The thresholds with tp, fp, tn and fn of the alarms that they raise over `scores`."""
    alarm = usable("score") & (F.col("score") >= F.col("threshold"))
    counts = confusion_matrix(scores.join(F.broadcast(thresholds), "detector"), alarm, "actual", ["detector", "budget"])
    return thresholds.join(counts, ["detector", "budget"], "left").fillna(0, CONFUSION_COLUMNS)
