"""Streaming jobs over the capture tables in ``data_dir``.

Each job reads its table as a stream, runs until everything available is
processed, and returns the resulting table. Outputs and checkpoints live in
a fresh folder under the shared checkpoint root; calling the underlying
``flowsentry.streaming.queries`` functions again with the same folders
resumes the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowsentry.schema import CAPTURE_SCHEMA, LINES_SCHEMA
from flowsentry.session import job_folder, path_status
from flowsentry.sources.files import BATCH_BYTES
from flowsentry.sources.tables import CAPTURE_LINES, TRAIN_CAPTURE, table_path
from flowsentry.streaming import queries as Q


def _stream(spark: SparkSession, schema, folder: str, pattern: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("pathGlobFilter", pattern).parquet(folder))


def capture_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Capture files of a folder matching ``pattern``, read as a stream with the fixed schema."""
    return _stream(spark, CAPTURE_SCHEMA, folder, pattern, batch_bytes)


def lines_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw capture-line files of a folder, read as a stream."""
    return _stream(spark, LINES_SCHEMA, folder, pattern, batch_bytes)


def _table_stream(spark: SparkSession, schema, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` as a stream, stored as one file or as a folder of part files."""
    status = path_status(spark, table_path(data_dir, name))
    if status is not None and status.isDirectory():
        return _stream(spark, schema, table_path(data_dir, name), "*.parquet")
    return _stream(spark, schema, data_dir, f"{name}.parquet")


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = job_folder(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the default rules, appended as connections stream in."""
    out, ckpt = _folders(spark, "alert_stream")
    Q.alerts(_table_stream(spark, CAPTURE_SCHEMA, data_dir, TRAIN_CAPTURE), out, ckpt)
    return spark.read.parquet(out).select(*Q.ALERT_COLUMNS)


def session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host session state kept across micro-batches; latest state per host."""
    out, ckpt = _folders(spark, "session_stream")
    Q.sessions(_table_stream(spark, CAPTURE_SCHEMA, data_dir, TRAIN_CAPTURE), out, ckpt)
    return Q.session_table(spark, out)


def stream_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running normal and attack totals over the stream."""
    out, ckpt = _folders(spark, "stream_summary")
    Q.summary(_table_stream(spark, CAPTURE_SCHEMA, data_dir, TRAIN_CAPTURE), out, ckpt)
    return Q.summary_table(spark, out)


def stream_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-service edges maintained from the stream."""
    out, ckpt = _folders(spark, "stream_edges")
    Q.edges(_table_stream(spark, CAPTURE_SCHEMA, data_dir, TRAIN_CAPTURE), out, ckpt)
    return Q.edges_table(spark, out)


def stream_connection_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines parsed and validated as a stream; the typed rows."""
    out, ckpt = _folders(spark, "stream_ingest")
    Q.ingest(_table_stream(spark, LINES_SCHEMA, data_dir, CAPTURE_LINES), out, ckpt)
    return spark.read.parquet(os.path.join(out, "connections")).drop("batch_id")
