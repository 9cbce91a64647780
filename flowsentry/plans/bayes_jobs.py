"""Naive Bayes and split jobs over the capture tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.features import CATEGORICAL_FEATURES
from flowsentry.functions.labels import attack_class, is_attack
from flowsentry.operators import bayes as B
from flowsentry.operators.backtest import daily_backtest as backtest
from flowsentry.operators.evaluation import confusion_aggs, confusion_matrix, metric_columns
from flowsentry.operators.profile import dedupe
from flowsentry.operators.split import train_test_split as split_rows
from flowsentry.session import Scratch, job_folder
from flowsentry.sources.tables import BAYES_COUNTS, TEST_CAPTURE, TRAIN_CAPTURE, read_capture, read_table


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("label").isNotNull())


def fit(df: DataFrame) -> DataFrame:
    """Count model from labelled rows: class 'attack' or 'normal' from the label."""
    return B.fit_counts(labelled(df), attack_class("label"))


def save_counts(model: DataFrame) -> DataFrame:
    """Write a count model as a new table version and read it back."""
    path = os.path.join(job_folder(model.sparkSession, "bayes_model"), "counts")
    model.write.mode("error").parquet(path)
    return model.sparkSession.read.parquet(path)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of the labelled training capture."""
    return split_rows(labelled(read_capture(spark, data_dir)).select("conn_id")).select("conn_id", "part")


def bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the labelled training capture, write the count table as the
    model, and return it with class sizes and feature domains."""
    return B.describe(save_counts(fit(read_capture(spark, data_dir))))


def bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count model merged with the training capture's counts,
    written as a new version; the stored table stays as it is."""
    stored = read_table(spark, data_dir, BAYES_COUNTS)
    return save_counts(B.update(stored, fit(read_capture(spark, data_dir))))


def _trained(spark: SparkSession, data_dir: str) -> B.NaiveBayesModel:
    return B.NaiveBayesModel(save_counts(fit(read_capture(spark, data_dir))))


def bayes_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row and trained class, the Naive Bayes log score."""
    model = _trained(spark, data_dir)
    return model.log_scores(read_capture(spark, data_dir, TEST_CAPTURE), ["conn_id"])


def bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every test connection."""
    model = _trained(spark, data_dir)
    return model.predict(read_capture(spark, data_dir, TEST_CAPTURE)).select("conn_id", "predicted")


def _stored(spark: SparkSession, data_dir: str) -> B.NaiveBayesModel:
    return B.NaiveBayesModel(read_table(spark, data_dir, BAYES_COUNTS))


def stored_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every test connection from the stored count model."""
    return _stored(spark, data_dir).predict(read_capture(spark, data_dir, TEST_CAPTURE)).select("conn_id", "predicted")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the stored model on the test capture."""
    scored = _stored(spark, data_dir).predict(read_capture(spark, data_dir, TEST_CAPTURE))
    counts = confusion_matrix(scored, F.col("predicted") == F.lit("attack"), is_attack("label"))
    return counts.select("*", *metric_columns())


def bayes_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 holdout of the labelled training capture: fit on 80, report on 20."""
    rows = split_rows(labelled(read_capture(spark, data_dir)).select("conn_id", "label", *CATEGORICAL_FEATURES))
    rows = Scratch(spark, "bayes-holdout").materialize(rows.drop("conn_id"))
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")
    model = B.NaiveBayesModel(save_counts(fit(train)))
    scored = model.predict(test)
    counts = confusion_matrix(scored, F.col("predicted") == F.lit("attack"), is_attack("label"))
    # Every training row is labelled, so the class sizes sum to the train part.
    n_train = F.lit(model.total).cast("long")
    return counts.select(n_train.alias("train_rows"), (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows"),
                         "tp", "fp", "tn", "fn", *metric_columns())


def daily_backtest(spark: SparkSession, data_dir: str, recent_days: int = 7) -> DataFrame:
    """Naive Bayes over both captures, each day predicted by a model of all earlier days and by one of the last
    `recent_days` only: how much history is worth training on?"""
    columns = ["conn_id", "ts", "label", *CATEGORICAL_FEATURES]
    train, test = (dedupe(labelled(read_capture(spark, data_dir, name)).select(*columns)) for name in (TRAIN_CAPTURE, TEST_CAPTURE))
    return backtest(train.unionByName(test), F.to_date("ts"), attack_class("label"), {"all": None, "week": recent_days})
