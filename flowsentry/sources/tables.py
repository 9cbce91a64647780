"""Parquet capture tables in a data folder, read with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowsentry.schema import CAPTURE_SCHEMA, LINES_SCHEMA

TRAIN_CAPTURE = "conn_log"
TEST_CAPTURE = "holdout_log"
CAPTURE_LINES = "conn_lines"
NETWORK_LAYERS = "nn_layers"
BAYES_COUNTS = "nb_counts"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_capture(spark: SparkSession, data_dir: str, name: str = TRAIN_CAPTURE) -> DataFrame:
    """A connection capture (conn_log or holdout_log) with the fixed capture schema."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str = CAPTURE_LINES) -> DataFrame:
    """Raw capture lines: file, line_no, text."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, name))
