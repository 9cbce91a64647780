"""Places of rows in an order, without a task that sees all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import Scratch


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], scratch: Scratch) -> DataFrame:
    """The rows with `at`, their place from 0 within their group, and `n`, the rows of the group.

    Rows are sorted by `order`, which begins with the groups, across range
    partitions, so a large group spans several of them. Only one row per group
    and partition is needed to know where each partition begins.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id())
    rows = scratch.materialize(rows).withColumn("__part", F.shiftright("__row", 33))
    runs = rows.groupBy("__part", *groups).agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    group = Window.partitionBy(*groups)
    before = F.sum("__rows").over(group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("__part").alias("__of"), *[F.col(g).alias(f"__of_{g}") for g in groups], "__first",
                       F.coalesce(before, F.lit(0)).alias("__before"), F.sum("__rows").over(group).alias("n"))
    same = F.col("__part") == F.col("__of")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"__of_{g}"))
    placed = rows.join(runs, same).withColumn("at", F.col("__before") + F.col("__row") - F.col("__first"))
    return placed.select(*df.columns, "at", "n")
