"""Corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``.

The operators return texts, spans and files; the jobs add counts and digests
of them, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import bpe, decontaminate, licenses, lines, mixing, packing, quality, secrets, simhash, suffixes, tokenfile
from flowsentry.llm.order import number_rows
from flowsentry.session import Scratch, job_folder
from flowsentry.sources.tables import read_table

ID = "doc_id"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined_digest(values: Column) -> Column:
    """SHA-256, in hex, of strings joined by commas."""
    return F.sha2(F.concat_ws(",", values), 256)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that belong to benchmark passages and the items they come from."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontaminate.find_benchmark_passages(docs, items, keep=[ID])
    return found.select(ID, "found.n_words", decontaminate.words_hit().alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                        joined_digest(F.col("found.items")).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its similarity fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return groups.select(ID, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many credentials of each kind it leaks, and where."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), job_folder(spark, "secret-ledger"), keep=[ID], name="found")
    kinds = F.array(*[F.lit(r.kind) for r in secrets.RULES])
    spans = lambda rows: F.transform(rows, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(ID, count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        joined_digest(spans(F.filter("found", lambda s: s["kind"] < 3))).alias("base_sha256"),
                        F.concat_ws(",", spans(F.col("found"))).alias("spans"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the license notices it holds."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"), keep=[ID], name="notices")
    phrases = F.filter("notices.found", lambda d: d["phrase"])
    labels = lambda rows: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(rows, lambda d: d["label"]))))
    starts = F.transform(phrases, lambda d: d["start"])
    return found.select(ID, "notices.n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("notices.found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices.found", lambda d: d["score"])), F.lit(0.0)).alias("score"))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files; per document, its place and checksum as read back from them."""
    files = tokenfile.write_token_files(read_table(spark, data_dir, "documents"), job_folder(spark, "token-files"),
                                        tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenfile.read_token_files(files)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the measures of the quality rules and whether all rules keep it."""
    scored = quality.measure_documents(read_table(spark, data_dir, "documents"), keep=[ID]).select(ID, "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(ID, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"))


def pack_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' token ids into windows of 1024; one row per piece of a document."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, window=1024)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its size in bytes and in tokens, and whether it exceeds a window of 1024 tokens."""
    counted = bpe.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), keep=[ID])
    return counted.select(ID, "counts.*", (F.col("counts.n_tokens") > 1024).alias("over_limit"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is strings of 400 bytes that occur elsewhere too, and a digest of the rest."""
    cut = suffixes.remove_repeats(read_table(spark, data_dir, "documents"), keep=[ID])
    return cut.select(ID, "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is lines that match an earlier line, and a digest of the rest."""
    cut = lines.remove_repeated_lines(read_table(spark, data_dir, "documents"), keep=[ID])
    return cut.select(ID, "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of one and a half times the corpus takes, in training order.

    Sources weigh 5, 2 and 1 in turn, in order of their names. The heavy ones grow in the course of training and the light ones fade.
    """
    docs = read_table(spark, data_dir, "documents")
    sources = number_rows(docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()], Scratch(spark, "source-weights"))
    kinds = F.array(*[F.struct(F.lit(w).alias("weight"), F.array(*map(F.lit, s)).alias("schedule")) for w, s in ((5.0, (1.0, 3.0)), (2.0, (1.0, 1.0)), (1.0, (3.0, 1.0)))])
    weights = sources.select("source", F.get(kinds, (F.col("at") % 3).cast("int")).alias("kind")).select("source", "kind.*")
    mixed = mixing.mix_sources(docs, weights, amount=1.5, most=2.0)
    first = F.get("copies", 0)["position"]
    return mixed.select(ID, "size", "source_size", "target", "taken", first.alias("position")).orderBy(F.col("position").asc_nulls_last(), ID)
