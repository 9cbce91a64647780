"""Events in order of time, per key: the latest one before, and groups without long gaps.

Both look back over a key's earlier rows. Time is cut into blocks, each key's
block is handled by itself, and a table with one row per key and block carries
on what came before. So a busy key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.operators.traffic import event_micros
from flowsentry.session import Scratch

BLOCK_MINUTES = 60
MINUTE = 60_000_000


def _earlier(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, name: str, carry: Sequence[str] = (),
                  block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """`rows` with the struct `name`: time (`ts`) and `carry` columns of the latest event with equal keys and a strictly smaller time.

    It is null if there is none, or if a key is null. Events of one time are ordered by their `carry` columns.
    """
    micros, block = event_micros(ts), F.expr(f"_us div {block_minutes * MINUTE}")
    event = F.struct(micros.alias("_us"), F.col(ts), *carry)
    both = rows.withColumn("_row", F.lit(True)).unionByName(events.select(*keys, ts, event.alias("_event")), allowMissingColumns=True)
    both = both.withColumn("_us", micros).withColumn("_blk", block)
    inside = F.max("_event").over(Window.partitionBy(*keys, "_blk").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1))
    blocks = both.groupBy(*keys, "_blk").agg(F.max("_event").alias("_event"))
    blocks = blocks.select(*keys, "_blk", F.max("_event").over(_earlier(Window.partitionBy(*keys).orderBy("_blk"))).alias("_before"))
    found = both.withColumn("_inside", inside).where("_row").join(blocks, [*keys, "_blk"], "left")
    latest = F.coalesce("_inside", "_before")
    return found.withColumn(name, F.when(latest.isNotNull(), F.struct(*[latest[c].alias(c) for c in (ts, *carry)]))).select(*rows.columns, name)


def group_by_gaps(df: DataFrame, key: str, ts: str, gap_minutes: float, distinct: Sequence[str], combined: dict[str, Callable[[str], Column]],
                  block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Groups of each key's rows in which no row comes more than the gap after the one before.

    One row per group: key, start, end, rows, the number of distinct non-null
    values of each `distinct` column, and each `combined` column under its
    aggregate, which must also combine partial results (a maximum does).
    """
    gap, own = int(gap_minutes * MINUTE), [key, "_blk", "_part"]
    rows = df.withColumn("_us", event_micros(ts)).withColumn("_blk", F.expr(f"_us div {block_minutes * MINUTE}"))
    inside = Window.partitionBy(key, "_blk").orderBy("_us")
    opens = F.coalesce((F.col("_us") - F.lag("_us").over(inside) > gap).cast("int"), F.lit(0))
    rows = rows.withColumn("_opens", opens).withColumn("_part", F.sum("_opens").over(inside))
    # what one block holds of a group, per combination of the values to count
    pieces = rows.groupBy(*own, *distinct).agg(F.min(ts).alias("start"), F.max(ts).alias("end"), F.count("*").alias("rows"), *[f(c).alias(c) for c, f in combined.items()])
    pieces = Scratch(df.sparkSession, "gap-groups").materialize(pieces)
    parts = pieces.groupBy(*own).agg(F.min("start").alias("_first"), F.max("end").alias("_last"))
    order = Window.partitionBy(key).orderBy("_first")
    begins = F.coalesce(event_micros("_first") - F.lag(event_micros("_last")).over(order) > gap, F.lit(True))
    parts = parts.withColumn("_begins", F.when(begins, F.col("_first"))).withColumn("_group", F.max("_begins").over(order))
    whole = pieces.join(parts.select(*own, "_group"), own).groupBy(key, "_group")
    return whole.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows"),
                     *[F.count_distinct(c).alias(c) for c in distinct], *[f(c).alias(c) for c, f in combined.items()]).drop("_group")
