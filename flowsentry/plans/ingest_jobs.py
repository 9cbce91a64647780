"""Ingest jobs: raw capture lines to a typed connection table and a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.labels import strip_edges
from flowsentry.operators.keys import join_small, with_position
from flowsentry.schema import RECORD_COLUMNS
from flowsentry.session import Scratch, job_folder
from flowsentry.sources import text as X
from flowsentry.sources.files import read_text_files
from flowsentry.sources.tables import read_lines

LINE_COLUMNS = ["file", "line_no", "text"]


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that doesn't parse: file, line_no, text and reason."""
    return X.rejected(X.parse_lines(lines), LINE_COLUMNS)


def parsed_once(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """All parsed lines as a written table, with the text of rejected ones only."""
    parsed = X.parse_lines(lines).withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))
    return scratch.materialize(parsed.select(*LINE_COLUMNS, "reason", *RECORD_COLUMNS))


def write_rows(parsed: DataFrame, path: str) -> None:
    """Write the accepted lines as typed rows, with row_id in order of files and lines."""
    good = with_position(X.accepted(parsed), "line_no", "row_id", leading=["file"])
    good.select("row_id", "file", "line_no", *RECORD_COLUMNS).write.mode("error").parquet(path)


def load_lines(lines: DataFrame, out_dir: str, strict: bool = False) -> tuple[str, str]:
    """Parse, number and write: typed rows (row_id in file and line order) to
    ``out_dir/connections`` and rejected lines to ``out_dir/quarantine``.

    With ``strict``, a rejected line stops the load before anything but the
    quarantine is written; the error names the first one.
    """
    rows_path = os.path.join(out_dir, "connections")
    bad_path = os.path.join(out_dir, "quarantine")
    scratch = Scratch(lines.sparkSession, "ingest-parsed")
    parsed = parsed_once(lines, scratch)
    X.rejected(parsed, LINE_COLUMNS).write.mode("error").parquet(bad_path)
    if strict:
        for bad in lines.sparkSession.read.parquet(bad_path).orderBy("file", "line_no").take(1):
            raise ValueError(f"{bad.file}, line {bad.line_no}: {bad.reason}: {bad.text}")
    write_rows(parsed, rows_path)
    scratch.drop(parsed)
    return rows_path, bad_path


def load_folder(spark: SparkSession, path: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Load capture text files, each whole or not at all, and report on each file.

    A file with a rejected line is left out; the typed rows of all others go to
    ``out_dir/connections`` in order of their names. The report has one row per
    file with a line: file, loaded, good_lines (accepted ones before the first
    rejected line), and this line's bad_line, bad_text and reason. With
    ``strict``, the first rejected line stops the load with an error instead.
    """
    lines, scratch = read_text_files(spark, path), Scratch(spark, "folder-parsed")
    parsed = parsed_once(lines, scratch)
    first = F.min_by(F.struct(F.col("line_no").alias("bad_line"), strip_edges("text").alias("bad_text"), "reason"), "line_no")
    bad = scratch.materialize(parsed.where("reason is not null").groupBy("file").agg(first.alias("bad")).select("file", "bad.*"))
    if strict:
        for r in bad.orderBy("file").take(1):
            raise ValueError(f"{r.file}, line {r.bad_line}: {r.reason}: {r.bad_text}")
    write_rows(join_small(parsed, bad.select("file"), ["file"], "left_anti"), os.path.join(out_dir, "connections"))
    before = join_small(parsed.select("file", "line_no", "reason"), bad.select("file", "bad_line"), ["file"], "left")
    good = before.where("reason is null and (bad_line is null or line_no < bad_line)").groupBy("file").agg(F.count("*").alias("good_lines"))
    files = lines.select("file").distinct().join(good, "file", "left").join(bad, "file", "left")
    return files.select("file", F.col("bad_line").isNull().alias("loaded"), F.coalesce("good_lines", F.lit(0)).alias("good_lines"), "bad_line", "bad_text", "reason")


def load_connection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed connection rows of the capture lines, validated and numbered in file order."""
    rows_path, _ = load_lines(read_lines(spark, data_dir), job_folder(spark, "ingest"))
    return spark.read.parquet(rows_path)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank capture line the loader rejects, with its reason."""
    return rejected_lines(read_lines(spark, data_dir))
