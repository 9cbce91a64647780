"""Quality rules as a short-circuit cascade, in Spark's own functions.

A rule rejects a document by a condition on measures of its text. The cascade
tries each rule on a sample, notes what it costs and how many documents it
rejects, and then applies the rules by rejections per cost: a document that an
early rule rejects never pays for the later ones. The order changes the speed
only, not which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.session import Scratch

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Documents that the order of the rules is estimated on.
SAMPLE_ROWS = 2_000


class Rule(NamedTuple):
    """A name and the condition, over the measures, that rejects a document."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


#: Symbols are limited to a tenth of the words, a usual share for prose. One that stands alone is a word too.
RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("mostly_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("single_letters", lambda m: 2 * m["word_chars"] < 3 * m["n_words"]),
    Rule("repeated_lines", lambda m: 5 * m["n_dup_lines"] > 4 * m["n_lines"]),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def count_repeat_words(words: Column) -> Column:
    """Words in three-word windows that the text has twice or more.

    Windows are sorted by hash with their places; equal neighbours are
    repeats. Their places, sorted again, give the words covered.
    """
    windows = lambda w: F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))))
    same = lambda s, i, x: F.coalesce(F.get(s, i)["hash"] == x["hash"], F.lit(False))
    places = lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: same(s, i + 1, x) | ((i > 0) & same(s, F.greatest(i - 1, F.lit(0)), x))), lambda x: x["at"]))
    covered = lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                                    F.lit(0), lambda a, b: a + b)
    return let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(windows(w), lambda s: let(places(s), covered))))


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def count_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_of(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(text: str = "text") -> dict[str, Column]:
    """What the rules look at; a null text is empty."""
    t = F.coalesce(F.col(text).cast("string"), F.lit(""))
    made = {
        "n_words": F.size(words_of(t)),
        "word_chars": F.char_length(F.translate(t, BLANKS, "")),
        "n_symbols": F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, "")),
        "n_lines": F.size(lines_of(t)),
        "n_dup_lines": count_dup_lines(t),
        "n_repeat_words": count_repeat_words(words_of(t)),
    }
    return {k: v.cast("bigint") for k, v in made.items()}


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of about `sample_rows` documents."""
    rows = docs.count()
    if not rows:
        return list(rules)
    share = min(1.0, sample_rows / rows)
    sample = Scratch(docs.sparkSession, "quality-sample").materialize(docs.select(text).sample(share, seed=7)).coalesce(1)
    gain = {}
    for rule in rules:
        rejected = sample.agg(F.count_if(F.coalesce(rule.rejects(measures(text)), F.lit(False))))
        start = time.perf_counter()
        count = rejected.head()[0]
        gain[rule.name] = count / (time.perf_counter() - start)
    return sorted(rules, key=lambda r: -gain[r.name])


def first_rejection(rules: Sequence[Rule], found: Mapping[str, Column]) -> Column:
    """Name of the first rule that rejects a document, null if none does; later rules are then not evaluated."""
    return F.coalesce(*[F.when(r.rejects(found), F.lit(r.name)) for r in rules])


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows that no rule rejects, unchanged. A null text is empty and so too short."""
    return docs.where(first_rejection(order_rules(docs, rules, text), measures(text)).isNull())


def measure_documents(docs: DataFrame, keep: Sequence[str], rules: Sequence[Rule] = RULES, text: str = "text",
                      name: str = "quality") -> DataFrame:
    """The columns `keep` of every document and the struct `name`: all measures, and the rule that rejects it."""
    found = docs.select(*[F.col(f"`{c}`") for c in keep if c != name], F.struct(*[v.alias(k) for k, v in measures(text).items()]).alias(name))
    seen = {k: F.col(name)[k] for k in measures(text)}
    return found.withColumn(name, F.col(name).withField("rejected_by", first_rejection(order_rules(docs, rules, text), seen)))
