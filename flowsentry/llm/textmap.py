"""Running array code over a text column, one bounded chunk of rows at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 8 << 20

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(b if chr(b).isdigit() or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32
                   for b in range(256))
#: Lower-cases A-Z only.
LOWER_BYTES = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))


def per_worker(key: str, make: Callable[[], object]) -> object:
    """A value made once per Python worker and kept for its later tasks.

    Functions of this package reach the workers by value, so their module's
    globals start anew in each task; a module object of the worker does not.
    """
    store = sys.modules.setdefault("_flowsentry_worker_store", ModuleType("_flowsentry_worker_store"))
    if not hasattr(store, key):
        setattr(store, key, make())
    return getattr(store, key)


def chunks(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `limit` bytes of text each; a longer text stands alone."""
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        if size and size + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, text: str, keep: Sequence[str], name: str, result: str,
              work: Callable[..., Sequence[Sequence]], chunk_bytes: int = CHUNK_BYTES, also: Sequence[str] = ()) -> DataFrame:
    """The columns `keep` of every row, and a struct column `name` that `work` computes from the texts.

    `work` gets the UTF-8 bytes of a chunk of texts (null: empty), and the
    values of the columns `also`, and returns one sequence per field of
    `result` (DDL), each as long as the chunk. A kept column called `name` is
    replaced. Rows are neither lost nor moved.
    """
    keep = [c for c in keep if c != name]
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("__text"),
                       *[F.col(f"`{c}`").alias(f"__also_{i}") for i, c in enumerate(also)])
    made_type = StructType.fromDDL(result)
    schema = StructType([*(source.schema[c] for c in keep), StructField(name, made_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(made_type)
        for batch in batches:
            for part in chunks(batch, "__text", chunk_bytes):
                texts = [t or b"" for t in part.column("__text").cast(pa.binary()).to_pylist()]
                others = [part.column(f"__also_{i}").to_pylist() for i in range(len(also))]
                fields = [v if isinstance(v, pa.Array) else pa.array(v, type=f.type)
                          for v, f in zip(work(texts, *others), kind, strict=True)]
                made = pa.StructArray.from_arrays(fields, fields=list(kind))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), made], names=[*keep, name])

    return source.mapInArrow(run, schema)


def row_key(doc_id: str, text: str) -> tuple[F.Column, F.Column]:
    """What tells documents apart: id and text. Rows that agree in both are one document."""
    return F.col(f"`{doc_id}`").alias("__id"), F.xxhash64(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).alias("__hash")


def without_spans(docs: DataFrame, spans: DataFrame, keep: Sequence[str], doc_id: str, text: str, name: str) -> DataFrame:
    """The columns `keep` and the struct `name`: kept (the text's bytes outside all spans), n_bytes, n_removed, n_spans.

    `spans` has __id and __hash of a document and start and end in bytes; they may overlap or repeat.
    """
    import numpy as np

    lists = spans.groupBy("__id", "__hash").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    key = [k.alias(f"{n}_own") for k, n in zip(row_key(doc_id, text), ("__id", "__hash"), strict=True)]
    joined = docs.select("*", *key).join(lists, F.col("__id_own").eqNullSafe(F.col("__id")) & (F.col("__hash_own") == F.col("__hash")), "left")

    def cut(texts: list[bytes], found: list) -> tuple[list, list, list, list]:
        kept, runs = [], []
        for t, rows in zip(texts, found, strict=True):
            if not rows:
                kept.append(t)
                runs.append(0)
                continue
            edge = np.zeros(len(t) + 1, np.int32)
            np.add.at(edge, [r["start"] for r in rows], 1)
            np.add.at(edge, [r["end"] for r in rows], -1)
            gone = np.cumsum(edge)[:-1] > 0
            runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (gone[:1].sum())))
            kept.append(np.frombuffer(t, np.uint8)[~gone].tobytes() if runs[-1] else t)
        return kept, [len(t) for t in texts], [len(t) - len(k) for t, k in zip(texts, kept, strict=True)], runs

    result = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return map_texts(joined, text, keep, name, result, cut, also=["__spans"])
