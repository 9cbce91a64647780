"""Capture-line parsing: hand cases for every reading rule."""

from __future__ import annotations

import pytest
from flowsentry.plans.ingest_jobs import load_folder

# A made-up connection line that triggers no rule.
BASE = "0,tcp,http,SF,200,900,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,2,2,0,0,0,0,1.0,0,0,0,0,0,0,0,0,0,0,0,0,normal,20"


def _with(index, value, line=BASE):
    parts = line.split(",")
    parts[index] = value
    return ",".join(parts)


def test_folder_files_load_whole_or_not_at_all(spark, tmp_path):
    source = tmp_path / "raw"
    source.mkdir()
    texts = {"a.txt": [BASE, "", BASE], "b.txt": [BASE, " ", " short,line ", BASE, "another,one"], "c.txt": ["", " "], "d.txt": [BASE]}
    for name, lines in texts.items():
        (source / name).write_text("\r\n".join(lines) + "\n")
    report = load_folder(spark, str(source), str(tmp_path / "out"))
    got = sorted((r.file.rsplit("/", 1)[1], *r[1:]) for r in report.collect())
    assert got == [("a.txt", True, 2, None, None, None), ("b.txt", False, 1, 3, "short,line", "too_few_fields"),
                   ("c.txt", True, 0, None, None, None), ("d.txt", True, 1, None, None, None)]
    rows = spark.read.parquet(str(tmp_path / "out" / "connections")).orderBy("row_id").collect()
    assert [(r.row_id, r.file[-5:], r.line_no) for r in rows] == [(0, "a.txt", 1), (1, "a.txt", 3), (2, "d.txt", 1)]
    with pytest.raises(ValueError, match="b.txt, line 3: too_few_fields: short,line"):
        load_folder(spark, str(source), str(tmp_path / "strict"), strict=True)
