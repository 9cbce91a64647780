"""Traffic-window jobs: features recomputed from event times and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.operators import profile as P
from flowsentry.operators import traffic as T
from flowsentry.operators.keys import with_position
from flowsentry.operators.traffic import (HOST_WINDOW_FEATURES, TWO_SECOND_FEATURES, feature_drift, host_features,
                                          traffic_features)
from flowsentry.session import checkpoint_root
from flowsentry.sources.tables import TEST_CAPTURE, TRAIN_CAPTURE, read_capture, read_table


def traffic_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine two-second traffic features of every training connection,
    recomputed from event times over the capture without re-delivered copies."""
    return traffic_features(P.dedupe(read_capture(spark, data_dir), "conn_id"))


def host_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination-host features of every training connection over the
    last 100 connections in arrival order (conn_id order, re-delivered copies
    removed): counts to the same host and to the same service on it, and their
    service and error shares."""
    rows = P.dedupe(read_capture(spark, data_dir), "conn_id")
    return host_features(with_position(rows, "conn_id", "arrival"), "arrival")


def host_service_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every training connection, the share of the service's last 100 connections that went to other hosts."""
    return T.host_service_spread(P.dedupe(read_capture(spark, data_dir)))


def host_port_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every connection of both captures, the share of recent connections to the host's service from the same source port."""
    rows = []
    for capture, name, ports in (("train", TRAIN_CAPTURE, "conn_ports"), ("test", TEST_CAPTURE, "holdout_ports")):
        known = P.dedupe(read_capture(spark, data_dir, name)).select(F.lit(capture).alias("capture"), "conn_id", "dst_ip", "service")
        rows.append(known.join(read_table(spark, data_dir, ports), "conn_id", "left"))
    return T.host_port_reuse(rows[0].unionByName(rows[1]), "capture")


def traffic_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the training capture's recorded window attributes are from the
    ones recomputed from event times and arrival order: per feature, rows
    compared, both means and the mean and largest absolute difference.

    The recorded values ride along through the window passes, so nothing is
    joined back. The host-window result is checkpointed once; its features
    are compared there, and the two-second passes after it carry only their
    own recorded values."""
    features = TWO_SECOND_FEATURES + HOST_WINDOW_FEATURES
    rows = P.dedupe(read_capture(spark, data_dir), "conn_id")
    rows = rows.select("conn_id", "ts", "dst_ip", "service", "flag",
                       *[F.col(f).alias(f"recorded_{f}") for f in features])
    recorded_two = [f"recorded_{f}" for f in TWO_SECOND_FEATURES]
    recorded_host = [f"recorded_{f}" for f in HOST_WINDOW_FEATURES]
    checkpoint_root(spark)
    hosts = host_features(with_position(rows, "conn_id", "arrival"), "arrival",
                          keep=["ts", "flag", *recorded_two, *recorded_host]).checkpoint()
    host_drift = feature_drift(hosts, "recorded_", HOST_WINDOW_FEATURES)
    two = traffic_features(hosts.select("conn_id", "ts", "dst_ip", "service", "flag", *recorded_two),
                           keep=["flag", *recorded_two])
    return feature_drift(two, "recorded_", TWO_SECOND_FEATURES).unionByName(host_drift)
