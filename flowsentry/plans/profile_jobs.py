"""Label, feature and profiling jobs over the capture tables in ``data_dir``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions import features as X
from flowsentry.functions.labels import FAMILIES, attack_class, attack_family, attack_target, clean_label, is_attack
from flowsentry.operators import profile as P
from flowsentry.operators import separation as S
from flowsentry.schema import NUMBER_COLUMNS
from flowsentry.session import Scratch, job_folder
from flowsentry.sources.tables import TEST_CAPTURE, TRAIN_CAPTURE, read_capture


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels trimmed, with one trailing dot dropped, case kept."""
    return read_capture(spark, data_dir).select("conn_id", "label", clean_label("label").alias("clean_label"))


def with_attack_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground truth per connection as boolean, class name and 0/1 target."""
    return read_capture(spark, data_dir).select(
        "conn_id", is_attack("label").alias("is_attack"), attack_class("label").alias("cls"),
        attack_target("label").alias("target"))


def with_attack_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack family of each test connection."""
    return read_capture(spark, data_dir, TEST_CAPTURE).select("conn_id", attack_family("label").alias("family"))


def bucketize_rate(spark: SparkSession, data_dir: str, column: str = "same_srv_rate") -> DataFrame:
    """A rate and its LOW / MEDIUM / HIGH bucket."""
    return read_capture(spark, data_dir).select(
        "conn_id", F.col(column).alias("rate"), X.bucketize_rate(column).alias("bucket"))


def categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes evidence in long form: four (feature, value) rows per connection."""
    return X.categorical_features(read_capture(spark, data_dir), ["conn_id"])


def one_hot_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol indicator columns."""
    return read_capture(spark, data_dir).select("conn_id", *X.one_hot_protocol("protocol_type"))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-value network input per connection."""
    return read_capture(spark, data_dir).select("conn_id", X.feature_vector().alias("features"))


def count_by(spark: SparkSession, data_dir: str, column: str = "service") -> DataFrame:
    """Row count per value of a column."""
    return P.count_by(read_capture(spark, data_dir), column)


def relative_frequency(spark: SparkSession, data_dir: str, column: str = "flag") -> DataFrame:
    """Share of all rows per value of a column."""
    return P.relative_frequency(read_capture(spark, data_dir), column)


def feature_space_size(spark: SparkSession, data_dir: str,
                       columns: Sequence[str] = ("protocol_type", "service", "flag")) -> DataFrame:
    """Distinct values per categorical column and the size of their product space."""
    return P.feature_space_size(read_capture(spark, data_dir), columns)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack rows per family as a percentage of all rows."""
    return P.category_breakdown(read_capture(spark, data_dir))


def attack_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: labelled connections, attacks and attack share."""
    return P.attack_rate_by(read_capture(spark, data_dir), "service")


def unseen_attack_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack names of the test capture that the training capture never shows."""
    return P.unseen_attack_labels(read_capture(spark, data_dir, TRAIN_CAPTURE),
                                  read_capture(spark, data_dir, TEST_CAPTURE))


def dataset_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, normal and attack counts with percentages and attacks per family."""
    return P.dataset_summary(read_capture(spark, data_dir))


def dedupe_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture with re-delivered copies collapsed to one row per conn_id."""
    return P.dedupe(read_capture(spark, data_dir), "conn_id")


def connection_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per seven-field connection identity."""
    return P.connection_identity(read_capture(spark, data_dir))


def approx_host_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct services per source host (HyperLogLog)."""
    rows = read_capture(spark, data_dir).filter(F.col("src_ip").isNotNull() & F.col("service").isNotNull())
    return P.approx_distinct_per(rows, "src_ip", "service").withColumnRenamed("approx", "approx_services")


def approx_service_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per service: exact rows, estimated distinct source hosts, exact attack share."""
    return (read_capture(spark, data_dir).filter(F.col("service").isNotNull())
            .groupBy("service")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("src_ip", rsd).alias("approx_hosts"),
                 F.count_if(is_attack("label")).alias("attacks"))
            .select("service", "rows", "approx_hosts", (F.col("attacks") / F.col("rows")).alias("attack_share")))


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test record, how many training records are equal to it; writes the test capture without those that have one."""
    train, test = (P.dedupe(read_capture(spark, data_dir, name)) for name in (TRAIN_CAPTURE, TEST_CAPTURE))
    found = Scratch(spark, "train-matches").materialize(P.count_matches(test, train))
    found.where("train_matches = 0").drop("train_matches").write.mode("error").parquet(os.path.join(job_folder(spark, "clean-test-capture"), "holdout_log.parquet"))
    return found.select("conn_id", "train_matches")


def capture_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the test capture and Naive Bayes feature, the distance of its values from the training capture's."""
    train, test = (P.dedupe(read_capture(spark, data_dir, name)) for name in (TRAIN_CAPTURE, TEST_CAPTURE))
    return P.value_drift(test, train, F.to_date("ts"), "day")


def attribute_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric or flag attribute and attack family, how often a record of the family has the greater value than a
    normal one: 0.5 tells nothing, 0 and 1 tell the two apart. For choosing a detector's inputs."""
    rows = P.dedupe(read_capture(spark, data_dir).filter(F.col("label").isNotNull()))
    return S.separation(rows, {c: F.col(c) for c in NUMBER_COLUMNS}, attack_family("label"), FAMILIES)
