"""Row positions and surrogate keys.

A DataFrame has no order, so positions are computed from an order column.
The global position uses a two-level prefix sum: rows are cut into blocks of
``block_width`` consecutive order values, blocks are counted, the block table
gets a running offset, and each row adds its rank inside its block. Every task
sees one block or one part of the block table, never all of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import Scratch

DEFAULT_BLOCK_WIDTH = 1 << 22
MAX_BROADCAST_ROWS = 2_000_000


def block_of(order: str, block_width: int) -> Column:
    """Block number of a non-negative integer order value."""
    return F.expr(f"`{order}` div {int(block_width)}")


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a derived table whose size is checked: broadcast when it is small
    enough, otherwise a regular shuffle join."""
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def sum_before(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """A table, written once, with the sum of ``value`` over all rows that come before in ``order``.

    Each range partition is summed by itself; only the sums of whole
    partitions are added up in one task.
    """
    rows = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    rows = Scratch(df.sparkSession, "sums").materialize(rows)
    before = lambda w: F.coalesce(F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("_part").agg(F.sum(value).alias("_v")).select("_part", before(Window.orderBy("_part")).alias("_start"))
    inside = rows.withColumn("_v", F.col(value)).withColumn("_inside", before(Window.partitionBy("_part").orderBy(*order)))
    return inside.join(F.broadcast(parts), "_part").withColumn(name, F.col("_start") + F.col("_inside")).drop("_part", "_v", "_start", "_inside")


def with_position(df: DataFrame, order: str, name: str = "row_id",
                  block_width: int = DEFAULT_BLOCK_WIDTH, tiebreak: list[str] | None = None,
                  leading: list[str] | None = None) -> DataFrame:
    """Add the 0-based position of each row when sorted by ``leading`` columns
    and then the non-negative integer ``order`` (ties in any order, or by
    ``tiebreak``)."""
    lead = list(leading or [])
    ordering = [F.col(c) for c in lead] + [F.col(order)] + [F.col(c) for c in (tiebreak or [])]
    keys = lead + ["_blk"]
    blocked = df.withColumn("_blk", block_of(order, block_width))
    offsets = sum_before(blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), keys, "_n", "_offset").drop("_n")
    ranked = blocked.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering)))
    return (join_small(ranked, offsets, keys)
            .withColumn(name, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long"))
            .drop("_blk", "_offset", "_rn"))


def surrogate_key(position: str | Column, prefix: str, modulus: int) -> Column:
    """prefix || (position mod modulus), for records that carry no host."""
    pos = F.col(position) if isinstance(position, str) else position
    return F.concat(F.lit(prefix), F.pmod(pos, F.lit(modulus)).cast("string"))
