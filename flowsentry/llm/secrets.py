"""Leaked credentials in every version of every text, scanned once per version and rule.

A ledger table lists, by content hash, which rules in which version a text has
been scanned with and what they found. A scan hashes the given texts, scans
only pairs of text and rule version that the ledger lacks, adds them to the
ledger, and joins the finds back to all rows that hold the text. All work is
in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.quality import let

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEDGER = "blob string, finds array<struct<rule:string,version:int,spans:array<struct<start:int,end:int>>>>"


class SecretRule(NamedTuple):
    """A Java pattern; matches count if its group `group` has `least` characters. Raise `version` on any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    SecretRule("assign", ASSIGNMENT, group=2, least=12),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    SecretRule("host_token", r"\b(?:gh[opsur]|glpat|xox[abprs])[_-][A-Za-z0-9-]{20,}"),
)


def find_spans(text: Column, rule: SecretRule) -> Column:
    """Start and end (exclusive) of a rule's matches, in characters: lengths of matches and of what lies between, summed up."""
    pattern, whole = F.lit(rule.pattern), F.lit(0)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(x["hit"])
        counted = F.char_length(F.regexp_extract(x["hit"], rule.pattern, rule.group) if rule.group else x["hit"]) >= rule.least
        return F.when(x["hit"].isNull(), done).otherwise(F.struct(end.alias("at"), F.when(
            counted, F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["spans"]).alias("spans")))

    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, whole).alias("hit"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(start["spans"])


def read_ledger(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """One row per text hash with all finds of the given ledger folders."""
    rows = spark.read.schema(LEDGER).parquet(*folders) if folders else spark.createDataFrame([], LEDGER)
    return rows.groupBy("blob").agg(F.flatten(F.collect_list("finds")).alias("finds"))


def scan_secrets(docs: DataFrame, folder: str, earlier: Sequence[str] = (), keep: Sequence[str] = ("doc_id",), text: str = "text",
                 rules: Sequence[SecretRule] = RULES, name: str = "secrets") -> DataFrame:
    """The columns `keep` of every row and its finds `name`, an array of (start, kind number, end) by start.

    `folder` is a new folder for what this scan adds to the ledger, `earlier`
    the folders of earlier scans. A null text is empty. Rows with equal text
    share one scan.
    """
    keep = [c for c in keep if c != name]
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(F.sha2(content, 256).alias("blob"), content.alias("text")).dropDuplicates(["blob"])
    ask = [F.concat_ws(":", F.lit(r.kind), F.lit(r.version)) for r in rules]
    if earlier:
        seen = read_ledger(docs.sparkSession, earlier).select("blob", F.transform("finds", lambda x: F.concat_ws(":", x["rule"], x["version"])).alias("seen"))
        texts = texts.join(seen, "blob", "left").withColumn("todo", F.array_except(F.array(*ask), F.coalesce("seen", F.array().cast("array<string>"))))
        texts = texts.where(F.size("todo") > 0)
        due = lambda key: F.array_contains("todo", key)
    else:
        due = lambda key: F.lit(True)
    finds = [F.when(due(key), F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
             for key, r in zip(ask, rules, strict=True)]
    texts.select("blob", F.array_compact(F.array(*finds)).alias("finds")).write.parquet(folder)

    number = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}:{r.version}", i)])
    spans = F.flatten(F.transform("finds", lambda x: let(F.try_element_at(number, F.concat_ws(":", x["rule"], x["version"])), lambda kind: F.transform(
        F.when(kind.isNotNull(), x["spans"]).otherwise(F.slice(x["spans"], 1, 0)),
        lambda s: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))))))
    known = read_ledger(docs.sparkSession, [*earlier, folder]).select(F.col("blob").alias("__blob"), F.sort_array(spans).alias("__finds"))
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.sha2(content, 256).alias("__blob"))
    return rows.join(known, "__blob", "left").select(*keep, F.col("__finds").alias(name))
