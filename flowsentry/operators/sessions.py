"""Per-key session state machine, computed with windows instead of a loop.

A key starts NORMAL with no strikes. BLOCKED is final. A CRITICAL alert
blocks and keeps the strikes; any other alert adds one strike and clears the
clean streak, blocking at ``max_strikes``; in SUSPICIOUS a clean row extends
the streak, and ``recovery`` clean rows in a row return the key to NORMAL with
the strikes cleared.

The fold reduces to running aggregates. Call the alerts of a key episodes:
an alert opens a new episode when it is the first one or when more than
``recovery`` rows separate it from the previous alert. Within an episode the
strikes are the alerts so far. A key blocks at its first row that is critical
or brings the episode to ``max_strikes`` alerts. Before that, a row is
SUSPICIOUS when the last alert is fewer than ``recovery`` rows back.

Every quantity is a running sum, max or min, which composes across blocks of
consecutive order values. So rows are windowed per (key, block), blocks are
summarised, the block summaries get running prefixes per key, and rows join
their block's prefix. A key that holds a third of all rows is spread over
many bounded blocks instead of one task.

The rows are windowed once, per (key, block), and checkpointed to the shared
checkpoint folder; everything after reads the checkpoint and only shuffles
per-block summaries, which are joined back. So the input is scanned and its
rows shuffled once, and a lost executor costs at most the pass after the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.operators.keys import DEFAULT_BLOCK_WIDTH, block_of
from flowsentry.session import checkpoint_root

CRITICAL_RANK = 4
MAX_STRIKES = 3
RECOVERY_ROWS = 5
STATES = ["NORMAL", "SUSPICIOUS", "BLOCKED"]


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def _cut(df: DataFrame) -> DataFrame:
    """Reliable checkpoint under the shared folder; keeps the partitioning."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def session_trace(df: DataFrame, key: str, order: str, rank: str, *,
                  max_strikes: int = MAX_STRIKES, recovery: int = RECOVERY_ROWS,
                  critical_rank: int = CRITICAL_RANK, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """State and strikes of each key after each of its rows.

    ``df`` has a key, an integer order column (non-negative, ties only between
    identical rows) and ``rank``: the alert's severity rank, null for a clean
    row. Rows with a null key are left out. Returns key, order, step (1-based
    position within the key), state and strikes.
    """
    rows = (df.filter(F.col(key).isNotNull())
            .select(F.col(key).alias("_key"), F.col(order).alias("_ord"), F.col(rank).alias("_rank"))
            .withColumn("_blk", block_of("_ord", block_width))
            .withColumn("_alert", F.col("_rank").isNotNull())
            .withColumn("_crit", F.coalesce(F.col("_rank") >= F.lit(critical_rank), F.lit(False))))

    # Pass 1: running values inside each (key, block).
    wl = Window.partitionBy("_key", "_blk").orderBy("_ord")
    wl_ln = Window.partitionBy("_key", "_blk").orderBy("_ln")
    rows = rows.withColumn("_ln", F.row_number().over(wl))
    rows = rows.withColumns({
        "_a_loc": F.sum(F.col("_alert").cast("long")).over(_running(wl_ln)),
        "_l_loc": F.max(F.when(F.col("_alert"), F.col("_ln"))).over(_running(wl_ln)),
        "_p_loc": F.max(F.when(F.col("_alert"), F.col("_ln"))).over(_before(wl_ln)),
    })
    inner_start = F.col("_alert") & F.col("_p_loc").isNotNull() & (F.col("_ln") - F.col("_p_loc") > F.lit(recovery))
    first_alert = F.col("_alert") & F.col("_p_loc").isNull()
    rows = rows.withColumns({
        "_e_loc": F.max(F.when(inner_start, F.col("_a_loc") - F.lit(1))).over(_running(wl_ln)),
        "_fa_ln": F.max(F.when(first_alert, F.col("_ln"))).over(_running(wl_ln)),
    })
    rows = _cut(rows)

    # Block summaries and their running prefixes per key.
    blocks = rows.groupBy("_key", "_blk").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(F.col("_alert").cast("long")).alias("_acnt"),
        F.max(F.when(F.col("_alert"), F.col("_ln"))).alias("_last_ln"),
        F.min(F.when(F.col("_alert"), F.col("_ln"))).alias("_first_ln"),
        F.max(F.when(inner_start, F.col("_a_loc") - F.lit(1))).alias("_e_int"),
    )
    wb = Window.partitionBy("_key").orderBy("_blk")
    blocks = blocks.withColumns({
        "_offset": F.coalesce(F.sum("_cnt").over(_before(wb)), F.lit(0)),
        "_pref_a": F.coalesce(F.sum("_acnt").over(_before(wb)), F.lit(0)),
    })
    blocks = blocks.withColumn("_abs_last", F.col("_offset") + F.col("_last_ln"))
    blocks = blocks.withColumn("_pref_l", F.max("_abs_last").over(_before(wb)))
    blocks = blocks.withColumn(
        "_fab", F.col("_first_ln").isNotNull()
        & (F.col("_pref_l").isNull() | (F.col("_offset") + F.col("_first_ln") - F.col("_pref_l") > F.lit(recovery))))
    blocks = blocks.withColumn(
        "_blk_e", F.greatest(F.when(F.col("_fab"), F.col("_pref_a")), F.col("_pref_a") + F.col("_e_int")))
    blocks = blocks.withColumn("_pref_e", F.max("_blk_e").over(_before(wb)))
    blocks = blocks.select("_key", "_blk", "_offset", "_pref_a", "_pref_l", "_fab", "_pref_e")

    rows = rows.join(blocks, ["_key", "_blk"])
    step = F.col("_offset") + F.col("_ln")
    episode_base = F.greatest(
        F.col("_pref_e"),
        F.when(F.col("_fab") & (F.col("_ln") >= F.col("_fa_ln")), F.col("_pref_a")),
        F.col("_pref_a") + F.col("_e_loc"),
    )
    strikes_now = F.coalesce(F.col("_pref_a") + F.col("_a_loc") - episode_base, F.lit(0))
    rows = rows.withColumns({
        "_step": step,
        "_last_alert": F.when(F.col("_l_loc").isNotNull(), F.col("_offset") + F.col("_l_loc")).otherwise(F.col("_pref_l")),
        "_k": strikes_now,
    })
    blocks_here = F.col("_crit") | (F.col("_alert") & (F.col("_k") >= F.lit(max_strikes)))
    rows = rows.withColumn(
        "_cand", F.when(blocks_here, F.struct(F.col("_step").alias("s"),
                                              (F.col("_k") - F.col("_crit").cast("long")).alias("k"))))

    # The first blocking row: candidates order by step, so a row's running
    # minimum inside its block is the block's earliest candidate once the row
    # has reached it. Blocks before contribute their prefix minimum.
    firsts = rows.groupBy("_key", "_blk").agg(F.min("_cand").alias("_blk_cand"))
    firsts = (firsts.withColumn("_pref_cand", F.min("_blk_cand").over(_before(wb)))
              .select("_key", "_blk", "_blk_cand", "_pref_cand"))
    rows = rows.join(firsts, ["_key", "_blk"])
    reached = F.when(F.col("_blk_cand").getField("s") <= F.col("_step"), F.col("_blk_cand"))
    blocked = F.least(F.col("_pref_cand"), reached)
    suspicious = F.col("_last_alert").isNotNull() & (F.col("_step") - F.col("_last_alert") < F.lit(recovery))
    return rows.select(
        F.col("_key").alias(key),
        F.col("_ord").alias(order),
        F.col("_step").cast("long").alias("step"),
        F.when(blocked.isNotNull(), F.lit("BLOCKED")).when(suspicious, F.lit("SUSPICIOUS"))
        .otherwise(F.lit("NORMAL")).alias("state"),
        F.when(blocked.isNotNull(), blocked.getField("k")).when(suspicious, F.col("_k"))
        .otherwise(F.lit(0)).cast("int").alias("strikes"),
    )


def state_counts(finals: DataFrame) -> DataFrame:
    """Keys per final state, zeros included, and the total."""
    state: Column = F.col("state")
    return finals.agg(
        F.count_if(state == "NORMAL").alias("normal"),
        F.count_if(state == "SUSPICIOUS").alias("suspicious"),
        F.count_if(state == "BLOCKED").alias("blocked"),
        F.count(F.lit(1)).alias("total"),
    )


def blocked_keys(finals: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` blocked keys with the smallest key strings, with their strikes."""
    top = finals.filter(F.col("state") == "BLOCKED").orderBy(key).limit(n)
    return top.select(F.row_number().over(Window.orderBy(key)).cast("int").alias("rank"), key, "strikes")
