"""From raw documents to packed training windows: five stages, each written before the next reads it.

``run(spark, data_dir)`` applies them to the ``documents`` table of a folder.
Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.decontaminate import find_benchmark_passages, is_contaminated
from flowsentry.llm.jobs import tokenizer_file
from flowsentry.llm.lines import remove_repeated_lines
from flowsentry.llm.packing import pack_documents
from flowsentry.llm.quality import keep_good_documents
from flowsentry.llm.simhash import keep_one_of_each
from flowsentry.session import Scratch
from flowsentry.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that match an earlier line. A document may become empty; n_chars follows the text."""
    text, found = F.col("__cut.kept").cast("string"), F.col("__cut.n_spans") > 0
    cut = remove_repeated_lines(docs, keep=docs.columns, name="__cut").withColumn("text", F.when(found, text).otherwise(F.col("text")))
    size = {"n_chars": F.when(found, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return cut.withColumns(size).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), keep=docs.columns, name="__found")
    return found.where(~is_contaminated("__found")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in windows of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, window=1024)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written under the session's checkpoint folder."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, data_dir))
    return docs
