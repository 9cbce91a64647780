"""Session jobs: per-host state machines over a capture's rule alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.labels import is_attack
from flowsentry.operators import sessions as S
from flowsentry.operators.keys import DEFAULT_BLOCK_WIDTH, surrogate_key, with_position
from flowsentry.operators.outcomes import final_sessions
from flowsentry.operators.rules import RuleSet
from flowsentry.session import Scratch
from flowsentry.sources.tables import read_capture

SURROGATE_MODULUS = 12000
SESSION_PREFIX = "host_sim_"


def alerts(df: DataFrame) -> DataFrame:
    """Rows with their highest default-rule severity rank (null when clean)."""
    return df.withColumn("rank", RuleSet().max_rank())


def trace_by_host(df: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Session trace keyed by src_ip, rows taken in conn_id order."""
    return S.session_trace(alerts(df).select("src_ip", "conn_id", "rank"), "src_ip", "conn_id", "rank",
                           block_width=block_width)


def session_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's session state and strikes after each of its connections."""
    return trace_by_host(read_capture(spark, data_dir))


def session_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last state, strikes and number of steps of every host."""
    finals = final_sessions(alerts(read_capture(spark, data_dir)), "src_ip", "conn_id", "rank")
    return finals.select("src_ip", "state", "strikes", "steps")


def blocking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What blocking each host from its first BLOCKED row on would have stopped: attacks, and normal connections lost."""
    finals = final_sessions(alerts(read_capture(spark, data_dir)), "src_ip", "conn_id", "rank", attack=is_attack())
    return finals.select("src_ip", F.col("steps").alias("connections"), "blocked_at",
                         (F.col("attacks") - F.col("attacks_stopped")).alias("attacks_passed"), "attacks_stopped", "normal_stopped")


def session_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts per final state and the total."""
    return S.state_counts(session_final_state(spark, data_dir))


def blocked_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five blocked hosts, smallest addresses first, with strikes."""
    return S.blocked_keys(session_final_state(spark, data_dir), "src_ip", 5)


def positioned(df: DataFrame) -> DataFrame:
    """The capture with row_id, its 0-based position in conn_id order."""
    return with_position(df, "conn_id", "row_id")


def with_surrogate_host(spark: SparkSession, data_dir: str, prefix: str = SESSION_PREFIX,
                        modulus: int = SURROGATE_MODULUS) -> DataFrame:
    """Surrogate host keys from row position: prefix || (row_id mod n)."""
    return positioned(read_capture(spark, data_dir).select("conn_id")).select(
        "conn_id", "row_id", surrogate_key("row_id", prefix, modulus).alias("host"))


def session_tracking_report(spark: SparkSession, data_dir: str, modulus: int = SURROGATE_MODULUS,
                            shown: int = 5) -> DataFrame:
    """Sessions on surrogate hosts: a summary row of final-state counts and
    the first blocked keys with their strikes."""
    rows = alerts(positioned(read_capture(spark, data_dir)))
    rows = rows.select(surrogate_key("row_id", SESSION_PREFIX, modulus).alias("key"), "row_id", "rank")
    finals = Scratch(spark, "session-report").materialize(final_sessions(rows, "key", "row_id", "rank").select("key", "state", "strikes"))
    summary = S.state_counts(finals).select(
        F.lit("summary").alias("kind"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("int").alias("strikes"), "normal", "suspicious", "blocked", "total")
    null_count = F.lit(None).cast("long")
    blocked = S.blocked_keys(finals, "key", shown).select(
        F.lit("blocked").alias("kind"), "key", "strikes", null_count.alias("normal"),
        null_count.alias("suspicious"), null_count.alias("blocked"), null_count.alias("total"))
    return summary.unionByName(blocked)
