"""What several tests compare with."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[tuple]:
    """All rows in an order of their own."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def words(text: str | None) -> list[str]:
    """Lower-case words without ASCII signs."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
