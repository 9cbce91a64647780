"""Exact, seeded train/test split without a global sort.

Rows sort by the hex md5 of ``'<seed>:' || id`` and then by id; the first
``floor(fraction * n)`` are train. The sort is never materialised. The key
(hash, id) of the last train row is found first: rows are counted per hash
prefix (at most 16**prefix_len blocks), the block holding the cut is
refined by longer prefixes while it is large, and only its rows are ranked.
Then one narrow pass compares every row's key with that literal. Copies of
the cut row (equal ids) are the only rows ranked among themselves, so the
train side holds exactly the cut count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_LEN = 4
MAX_RANK_ROWS = 1_000_000
HASH_LEN = 32


def split_hash(id_col: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _locate(counts: list[tuple[str, int]], rank: int) -> tuple[str, int, int]:
    """The block holding the 1-based ``rank``, the rank inside it and its size."""
    before = 0
    for prefix, n in sorted(counts):
        if before + n >= rank:
            return prefix, rank - before, n
        before += n
    raise ValueError("rank beyond the counted rows")


def cut_point(df: DataFrame, id_col: str = "conn_id", seed: int = 42, train_parts: int = 4, total_parts: int = 5,
              prefix_len: int = PREFIX_LEN, max_rank_rows: int = MAX_RANK_ROWS):
    """(hash, id, copies of that key on the train side) of the last train
    row, or None when the train side is empty. Only bounded prefix counts
    and one row reach the driver."""
    keyed = df.select(split_hash(id_col, seed).alias("_h"), F.col(id_col).alias("_id"))
    counts = [(r[0], r[1]) for r in keyed.groupBy(F.substring("_h", 1, prefix_len).alias("_p")).count().collect()]
    cut = sum(c for _, c in counts) * train_parts // total_parts
    if cut == 0:
        return None
    block, rank, size = _locate(counts, cut)
    while size > max_rank_rows and len(block) < HASH_LEN:
        width = min(HASH_LEN, len(block) + prefix_len)
        inside = keyed.filter(F.col("_h").startswith(block))
        counts = [(r[0], r[1]) for r in inside.groupBy(F.substring("_h", 1, width).alias("_p")).count().collect()]
        block, rank, size = _locate(counts, rank)
    # Copies share an id and sort together, so the smallest rank of the cut
    # row's id tells how many of its copies fall on the train side.
    ranked = (keyed.filter(F.col("_h").startswith(block))
              .withColumn("_rn", F.row_number().over(Window.orderBy("_h", "_id")))
              .withColumn("_first", F.min("_rn").over(Window.partitionBy("_id"))))
    last = ranked.filter(F.col("_rn") == rank).select("_h", "_id", "_first").first()
    return last["_h"], last["_id"], rank - last["_first"] + 1


def train_test_split(df: DataFrame, id_col: str = "conn_id", seed: int = 42, train_parts: int = 4,
                     total_parts: int = 5, prefix_len: int = PREFIX_LEN,
                     max_rank_rows: int = MAX_RANK_ROWS) -> DataFrame:
    """Add ``part`` = 'train' for the first floor(train_parts / total_parts * n)
    rows in hash order, 'test' for the rest."""
    point = cut_point(df, id_col, seed, train_parts, total_parts, prefix_len, max_rank_rows)
    if point is None:
        return df.withColumn("part", F.lit("test"))
    h_cut, id_cut, ties_in_train = point
    h, ident = split_hash(id_col, seed), F.col(id_col)
    before = (h < F.lit(h_cut)) | ((h == F.lit(h_cut)) & (ident < F.lit(id_cut)))
    others = (df.filter(~ident.eqNullSafe(F.lit(id_cut)))
              .withColumn("part", F.when(before, F.lit("train")).otherwise(F.lit("test"))))
    copies = df.filter(ident == F.lit(id_cut))
    # Copies of the cut row are identical; the first few are train.
    rn = F.row_number().over(Window.partitionBy(ident).orderBy(F.lit(0)))
    copies = (copies.withColumn("part", F.when(rn <= F.lit(ties_in_train), F.lit("train")).otherwise(F.lit("test"))))
    return others.unionByName(copies)
