"""Quality measures against plain Python, and the cascade against all rules at once."""

import re
from collections import Counter

from flowsentry.llm.quality import RULES, keep_good_documents, measure_documents

from .helpers import rows


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    covered = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def rejected(text):
    n, chars, symbols, lines, same, repeats = measured(text)
    return any(r.rejects({"n_words": n, "word_chars": chars, "n_symbols": symbols, "n_lines": lines, "n_dup_lines": same, "n_repeat_words": repeats}) for r in RULES)


def kept_ids(spark, *texts):
    return [r.doc_id for r in keep_good_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()]


def test_words_separated_by_symbols_are_rejected(spark):
    words = [f"word{i}" for i in range(100)]
    assert kept_ids(spark, " | ".join(words), " ".join(words), " ".join(words[:90]) + " |" * 9, " ".join(words[:80]) + " # * $ % & | < > #") == [1, 2]


def test_repeated_lines_are_compared_with_lines(spark):
    prose = " ".join(f"word{i}" for i in range(100))
    assert kept_ids(spark, prose + "\nmore" * 12, prose + "\nmore" * 3) == [1]
