"""Window traffic features derived from event times and arrival order.

A connection record carries counts over the connections of the two seconds
before it: to the same destination host (``count``) and to the same service
(``srv_count``), and the shares of those with SYN errors, rejections, the same
service or other hosts. It also carries counts over the last 100 connections:
to the same destination host (``dst_host_count``), to the same service on that
host (``dst_host_srv_count``) and their shares. This module recomputes them,
from ``ts`` and from the arrival position, so they can be rebuilt for captures
whose collector did not fill them, or checked against the recorded values.

Every feature is a count or sum over a range frame ``[x - window, x]`` per
key, with x the time or the position. A plain ``Window.partitionBy(key)``
would put a hot destination or a common service (``http``) in one task, so
the frame is split along x instead: rows are cut into buckets, and the rows
of a bucket's last ``window`` are also copied into the next bucket as
context. The window then runs per (key, bucket); every row finds all of its
frame inside its own bucket, and only the original rows are kept. A task
holds one key's rows of one bucket, and the extra copies are ``window /
bucket`` of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.operators.keys import with_position

# Connection status flags that count as SYN errors, and as rejections.
SYN_ERROR_FLAGS = ["S0", "S1", "S2", "S3"]
REJECT_FLAGS = ["REJ"]

WINDOW_SECONDS = 2
BUCKET_SECONDS = 60
HOST_WINDOW_ROWS = 100
BUCKET_ROWS = 1 << 20

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_micros(ts: str) -> Column:
    """Microseconds since the epoch of a timestamp without time zone, independent
    of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, CAST(`{ts}` AS TIMESTAMP_NTZ))")


def range_sums(df: DataFrame, keys: list[str], order: str, measures: dict[str, Column], prefix: str,
               window: int, bucket: int) -> DataFrame:
    """``df`` with ``<prefix>n`` (rows) and ``<prefix><name>`` (sums of each
    measure) over the rows of the same keys whose integer ``order`` value
    lies in ``[x - window, x]``. Rows with a null key get nulls."""
    if window > bucket:
        raise ValueError("the bucket must be at least as long as the window")
    base = df.withColumns({f"_m_{name}": c.cast("long") for name, c in measures.items()})
    slot = F.expr(f"`{order}` div {int(bucket)}")
    tail = F.col(order) - slot * F.lit(int(bucket)) >= F.lit(int(bucket - window))
    # Each row once in its own bucket, and once more as context of the next
    # bucket when it lies in its bucket's last window; one pass over the input.
    own = F.struct(slot.alias("_bkt"), F.lit(True).alias("_own"))
    context = F.struct((slot + F.lit(1)).alias("_bkt"), F.lit(False).alias("_own"))
    placed = F.when(tail, F.array(own, context)).otherwise(F.array(own))
    copies = base.withColumn("_place", F.explode(placed)).select("*", "_place.*").drop("_place")
    frame = (Window.partitionBy(*keys, "_bkt").orderBy(F.col(order))
             .rangeBetween(-int(window), Window.currentRow))
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    sums = {f"{prefix}n": F.when(keyed, F.count(F.lit(1)).over(frame))}
    for name in measures:
        sums[f"{prefix}{name}"] = F.when(keyed, F.sum(f"_m_{name}").over(frame))
    out = copies.withColumns(sums).filter(F.col("_own"))
    return out.drop("_bkt", "_own", *[f"_m_{name}" for name in measures])


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def _carried(base: list[str], keep: list[str] | None) -> list[str]:
    return base + [c for c in (keep or []) if c not in base]


def traffic_features(df: DataFrame, *, id_col: str = "conn_id", ts: str = "ts", host: str = "dst_ip",
                     service: str = "service", flag: str = "flag", window_seconds: float = WINDOW_SECONDS,
                     bucket_seconds: float = BUCKET_SECONDS, keep: list[str] | None = None) -> DataFrame:
    """The nine two-second traffic features of every connection, with the
    ``keep`` columns carried through.

    The frame of a connection at time t is every connection with a time in
    ``[t - window, t]``, itself and any of the same instant included. Host
    features are null when the destination host is unknown; srv_diff_host_rate
    too, as "another host" is then undefined.
    """
    w, b = int(round(window_seconds * 1e6)), int(round(bucket_seconds * 1e6))
    syn = F.coalesce(F.col(flag).isin(SYN_ERROR_FLAGS), F.lit(False))
    rej = F.coalesce(F.col(flag).isin(REJECT_FLAGS), F.lit(False))
    carried = _carried([id_col, ts, host, service], keep)
    rows = df.select(*carried, event_micros(ts).alias("_us"), syn.alias("_syn"), rej.alias("_rej"))
    errors = {"syn": F.col("_syn"), "rej": F.col("_rej")}
    rows = range_sums(rows, [host], "_us", errors, "_h_", w, b)
    rows = range_sums(rows, [service], "_us", errors, "_s_", w, b)
    rows = range_sums(rows, [host, service], "_us", {}, "_hs_", w, b)
    return rows.select(
        *carried,
        F.col("_h_n").cast("int").alias("count"),
        F.col("_s_n").cast("int").alias("srv_count"),
        _share("_h_syn", "_h_n").alias("serror_rate"),
        _share("_s_syn", "_s_n").alias("srv_serror_rate"),
        _share("_h_rej", "_h_n").alias("rerror_rate"),
        _share("_s_rej", "_s_n").alias("srv_rerror_rate"),
        _share("_hs_n", "_h_n").alias("same_srv_rate"),
        (F.lit(1.0) - _share("_hs_n", "_h_n")).alias("diff_srv_rate"),
        F.when(F.col(host).isNotNull(),
               F.lit(1.0) - _share("_hs_n", "_s_n")).alias("srv_diff_host_rate"),
    )


def host_features(df: DataFrame, position: str, *, id_col: str = "conn_id", host: str = "dst_ip",
                  service: str = "service", flag: str = "flag", window_rows: int = HOST_WINDOW_ROWS,
                  bucket_rows: int = BUCKET_ROWS, keep: list[str] | None = None) -> DataFrame:
    """The destination-host features over the last ``window_rows`` connections,
    with the ``keep`` columns carried through.

    ``position`` is each connection's 0-based arrival position, unique and
    without gaps, so the frame of a connection is itself and the
    ``window_rows - 1`` connections before it. Features are null when the
    destination host is unknown.
    """
    syn = F.coalesce(F.col(flag).isin(SYN_ERROR_FLAGS), F.lit(False))
    rej = F.coalesce(F.col(flag).isin(REJECT_FLAGS), F.lit(False))
    carried = _carried([id_col, position, host, service], keep)
    rows = df.select(*carried, syn.alias("_syn"), rej.alias("_rej"))
    errors = {"syn": F.col("_syn"), "rej": F.col("_rej")}
    w = int(window_rows) - 1
    rows = range_sums(rows, [host], position, errors, "_h_", w, int(bucket_rows))
    rows = range_sums(rows, [host, service], position, errors, "_hs_", w, int(bucket_rows))
    return rows.select(
        *carried,
        F.col("_h_n").cast("int").alias("dst_host_count"),
        F.col("_hs_n").cast("int").alias("dst_host_srv_count"),
        _share("_hs_n", "_h_n").alias("dst_host_same_srv_rate"),
        (F.lit(1.0) - _share("_hs_n", "_h_n")).alias("dst_host_diff_srv_rate"),
        _share("_h_syn", "_h_n").alias("dst_host_serror_rate"),
        _share("_hs_syn", "_hs_n").alias("dst_host_srv_serror_rate"),
        _share("_h_rej", "_h_n").alias("dst_host_rerror_rate"),
        _share("_hs_rej", "_hs_n").alias("dst_host_srv_rerror_rate"),
    )


def recent_counts(df: DataFrame, order: str, group: list[str], counted: dict[str, list[str]], window_rows: int = HOST_WINDOW_ROWS,
                  bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``df`` with, for each name in ``counted``, how many of the row itself and the ``window_rows - 1`` before it
    in its group have the row's values in the named columns.

    Rows need a value in each ``group`` column. A null in a counted column
    matches nothing and gives null.
    """
    out = with_position(df, order, "_at", leading=group)
    for name, columns in counted.items():
        out = range_sums(out, group + columns, "_at", {}, "_recent_", window_rows - 1, bucket_rows).withColumnRenamed("_recent_n", name)
    return out.drop("_at")


def host_service_spread(df: DataFrame, window_rows: int = HOST_WINDOW_ROWS) -> DataFrame:
    """Per connection, the share of its service's latest connections that went to other hosts, and how many these are.

    Connections without a destination are in no frame and get nulls.
    """
    known = df.where("dst_ip is not null").select("conn_id", "service", "dst_ip")
    counts = recent_counts(known, "conn_id", ["service"], {"srv_frame": [], "_same": ["dst_ip"]}, window_rows)
    spread = counts.select("conn_id", "srv_frame", (F.lit(1.0) - _share("_same", "srv_frame")).alias("dst_host_srv_diff_host_rate"))
    return spread.unionByName(df.where("dst_ip is null").select("conn_id"), allowMissingColumns=True)


def host_port_reuse(df: DataFrame, capture: str, window_rows: int = HOST_WINDOW_ROWS) -> DataFrame:
    """Per connection, the share of those to its service, among the latest to its destination, that came from its source port.

    ``capture`` keeps the rows of several captures apart. Connections without a
    known port count, but match none and get null.
    """
    known = df.where("dst_ip is not null").select(capture, "conn_id", "dst_ip", "service", "src_port")
    counts = recent_counts(known, "conn_id", [capture, "dst_ip"], {"_group": ["service"], "_port": ["service", "src_port"]}, window_rows)
    reuse = counts.select(capture, "conn_id", _share("_port", "_group").alias("dst_host_same_src_port_rate"))
    return reuse.unionByName(df.where("dst_ip is null").select(capture, "conn_id"), allowMissingColumns=True)


TWO_SECOND_FEATURES = ["count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
                       "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate"]
HOST_WINDOW_FEATURES = ["dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
                        "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
                        "dst_host_srv_rerror_rate"]


def feature_drift(df: DataFrame, recorded_prefix: str, features: list[str]) -> DataFrame:
    """Per feature, how far the recorded values (``<recorded_prefix><name>``)
    are from the recomputed ones (``<name>``): rows where both are known and
    finite, both means, and the mean and largest absolute difference. One
    aggregate over the table; the features become rows afterwards."""
    aggs = []
    for i, f in enumerate(features):
        rec, new = F.col(f"{recorded_prefix}{f}").cast("double"), F.col(f).cast("double")
        ok = rec.isNotNull() & new.isNotNull() & ~F.isnan(rec) & ~F.isnan(new)
        diff = F.abs(rec - new)
        aggs += [F.count_if(ok).alias(f"_n{i}"), F.avg(F.when(ok, rec)).alias(f"_r{i}"),
                 F.avg(F.when(ok, new)).alias(f"_c{i}"), F.avg(F.when(ok, diff)).alias(f"_a{i}"),
                 F.max(F.when(ok, diff)).alias(f"_m{i}")]
    per = [F.struct(F.lit(f).alias("feature"), F.col(f"_n{i}").cast("long").alias("rows"),
                    F.col(f"_r{i}").alias("recorded_mean"), F.col(f"_c{i}").alias("recomputed_mean"),
                    F.col(f"_a{i}").alias("mean_abs_diff"), F.col(f"_m{i}").alias("max_abs_diff"))
           for i, f in enumerate(features)]
    return df.agg(*aggs).select(F.inline(F.array(*per)))
