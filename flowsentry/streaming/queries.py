"""Streaming versions of alerts, sessions, running summaries, edges and ingest.

Each function takes a streaming DataFrame and output and checkpoint folders,
processes what is available, and can be called again with the same folders
to resume: the checkpoint holds source offsets and operator state, and every
sink is exactly-once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators import profile as P
from flowsentry.operators.outcomes import session_outcomes, session_runs
from flowsentry.operators.rules import RuleSet
from flowsentry.plans.graph_jobs import capture_edges
from flowsentry.schema import RECORD_COLUMNS

ALERT_COLUMNS = ["conn_id", "ts", "src_ip", "triggered", "max_severity"]


SESSION_OUTPUT = "src_ip string, state string, strikes int, steps long, late_rows long, code int, last_id long"


def advance_sessions(rows: DataFrame, before: DataFrame) -> DataFrame:
    """The sessions of all hosts in `rows` (src_ip, conn_id, rank), after these rows follow on the table `before`.

    A row older than the newest one already applied for its host is late: it is counted and does not change the state.
    """
    known = before.select(F.col("src_ip").alias("of"), "state", "strikes", "steps", "late_rows", "code", "last_id")
    late = F.coalesce(F.col("conn_id") < F.col("last_id"), F.lit(False))
    rows = rows.join(known.select("of", "last_id"), F.col("src_ip") == F.col("of"), "left")
    hosts = rows.groupBy("src_ip").agg(F.count_if(late).alias("new_late"), F.max("conn_id").alias("newest"))
    hosts = hosts.join(known, F.col("src_ip") == F.col("of"), "left")
    runs = session_runs(rows.where(~late), "src_ip", "conn_id", "rank", resumed=True)
    runs = runs.join(known.select("of", "code"), F.col("key") == F.col("of"), "left")
    ends = session_outcomes(runs, "host", F.coalesce(F.first("code"), F.lit(0)))
    ends = ends.select("host", *[F.col(c).alias(f"new_{c}") for c in ("state", "strikes", "steps", "code")])
    newer = lambda c: F.coalesce(f"new_{c}", c).alias(c)
    total = lambda c: (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"new_{c}"), F.lit(0))).alias(c)
    return hosts.withColumnRenamed("new_late", "new_late_rows").join(ends, F.col("src_ip") == F.col("host"), "left").select(
        "src_ip", newer("state"), newer("strikes"), total("steps"), total("late_rows"), newer("code"), F.greatest("last_id", "newest").alias("last_id"))


SUMMARY_OUTPUT = ("total long, unlabelled long, normal long, attacks long, normal_pct double, attack_pct double, "
                  "dos long, probe long, r2l long, u2r long, unknown long")


EDGES_OUTPUT = "host string, service string, weight long, attack_count long"
