"""Proposals for detection rules: the simplest conditions that mark attacks.

A condition sets the values of a few attributes. One that covers a given share
of all attacks can only be built from parts that do so too, and per choice of
attributes only a few values can reach that share. So the conditions of each
size are a short list, whatever the number of rows, and the next size is tried
from it. Rows are reduced to counted combinations of the values still in play.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.session import Scratch

#: Combinations that a task compares with all conditions at once; it bounds the task's memory.
STEP_ROWS = 1024
COUNTS = "part long, item long, attacks long, normals long"


def _extend(coded: DataFrame, parts: list[tuple[int, ...]], attribute: list[int]) -> DataFrame:
    """Attacks and normal records covered by each of `parts` with one more item of a later attribute."""
    n_items, whole = len(attribute), np.array(parts)
    later = np.array(attribute)[None, :] > np.array([attribute[p[-1]] for p in parts])[:, None]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, len(whole), n_items))
        for batch in batches:
            for at in range(0, len(batch), STEP_ROWS):
                rows = batch.iloc[at:at + STEP_ROWS]
                has = np.zeros((len(rows), n_items + 1), bool)  # the last column takes the values out of play
                has[np.arange(len(rows))[:, None], np.array(rows["items"].tolist(), int).reshape(len(rows), -1)] = True
                has = has[:, :-1]
                covered = has[:, whole].all(axis=2)
                for i, weight in enumerate(("attacks", "normals")):
                    sums[i] += covered.T @ (has * rows[weight].to_numpy(float)[:, None])
        part, item = np.nonzero(later & (sums.sum(axis=0) > 0))
        yield pd.DataFrame({"part": part, "item": item, "attacks": sums[0, part, item].astype(int), "normals": sums[1, part, item].astype(int)})

    return coded.mapInPandas(count, COUNTS).groupBy("part", "item").agg(F.sum("attacks").alias("attacks"), F.sum("normals").alias("normals"))


def rule_candidates(df: DataFrame, attack: Column, attributes: Mapping[str, Column], min_covered: float = 0.05,
                    min_share: float = 0.9, max_parts: int = 3) -> DataFrame:
    """Conditions of up to `max_parts` attributes that cover at least `min_covered` of all attacks, with attacks making up
    at least `min_share` of what they cover, and of which no smaller part does the same.

    `attributes` gives each attribute's value as text, in the order in which
    conditions name them; a null value takes part in no condition. Columns:
    condition, attacks, normals and attack_share.
    """
    spark, names = df.sparkSession, list(attributes)
    scratch = Scratch(spark, "rule-candidates")
    rows = df.select(attack.alias("_attack"), *[c.alias(a) for a, c in attributes.items()]).filter(F.col("_attack").isNotNull())
    rows = scratch.materialize(rows.groupBy(*names).agg(F.count_if("_attack").alias("attacks"), F.count_if(~F.col("_attack")).alias("normals")))
    total = rows.agg(F.sum("attacks")).head()[0] or 0
    covers = F.col("attacks") / F.lit(total) >= min_covered
    qualifies = lambda r: r.attacks / (r.attacks + r.normals) >= min_share
    found = []
    if total:
        single = rows.unpivot(["attacks", "normals"], names, "name", "value").filter(F.col("value").isNotNull())
        single = single.groupBy("name", "value").agg(F.sum("attacks").alias("attacks"), F.sum("normals").alias("normals")).filter(covers).collect()
        found = [([(r.name, r.value)], r.attacks, r.normals) for r in single if qualifies(r)]
        items = sorted(((names.index(r.name), r.value) for r in single if not qualifies(r)))
        attribute, live = [a for a, _ in items], [(i,) for i in range(len(items))]
        codes = []
        for a in sorted(set(attribute)):
            known = F.create_map(*[F.lit(x) for i, (b, value) in enumerate(items) if a == b for x in (value, i)])
            codes.append(F.coalesce(F.try_element_at(known, F.col(names[a])), F.lit(len(items))))
        if live:
            coded = rows.groupBy(F.array(*codes).alias("items")).agg(F.sum("attacks").alias("attacks"), F.sum("normals").alias("normals"))
            coded = scratch.materialize(coded)
        for size in range(2, max_parts + 1):
            if not live:
                break
            smaller, grown = set(live), []
            for r in _extend(coded, live, attribute).filter(covers).collect():
                condition = (*live[r.part], r.item)
                if all(part in smaller for part in combinations(condition, size - 1)):
                    if qualifies(r):
                        found.append(([(names[items[i][0]], items[i][1]) for i in condition], r.attacks, r.normals))
                    else:
                        grown.append(condition)
            live = grown
    table = [(" AND ".join(f"{a}={v}" for a, v in parts), attacks, normals, attacks / (attacks + normals)) for parts, attacks, normals in found]
    return spark.createDataFrame(table, "condition string, attacks long, normals long, attack_share double")
