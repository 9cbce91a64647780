"""Token ids of documents in compressed files that can be read one document at a time.

A file is a series of independent Zstandard frames, one per document in
ascending id order, followed by two skippable frames: the document ids, and
the seek table of the Zstandard seekable format (sizes and a checksum per
frame). Standard tools decompress the whole file; `read_tokens` fetches only
the frames that are asked for.
"""

from __future__ import annotations

import struct as binary
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.tokens import load_pieces

ID_FRAME, SEEK_FRAME, SEEK_MAGIC, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
#: A frame's entry in the seek table: compressed size, size, low half of XXH64.
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
FILES = "part int, path string, documents bigint, n_ids bigint"


class TokenFileWriter:
    """Appends documents to an open binary file; `close` adds ids and seek table."""

    def __init__(self, out) -> None:
        import zstandard

        self.out, self.pack = out, zstandard.ZstdCompressor(level=3).compress
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, tokens: bytes) -> None:
        import xxhash

        frame = self.pack(tokens)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def close(self) -> None:
        ids, table = np.array(self.ids, "<i8").tobytes(), np.array(self.entries, ENTRY).tobytes()
        self.out.write(binary.pack("<II", ID_FRAME, len(ids)) + ids)
        self.out.write(binary.pack("<II", SEEK_FRAME, len(table) + 9) + table)
        self.out.write(binary.pack("<IBI", len(self.entries), CHECKSUMS, SEEK_MAGIC))


def read_tokens(path: str, wanted: Collection[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """(document id, token ids as little-endian 32-bit bytes) of the wanted documents, or of all, in file order."""
    import xxhash
    import zstandard
    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        end = f.size()
        count, flags, magic = binary.unpack("<IBI", f.read_at(9, end - 9))
        if magic != SEEK_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table_at = end - 9 - count * ENTRY.itemsize
        table = np.frombuffer(f.read_at(count * ENTRY.itemsize, table_at), ENTRY)
        ids = np.frombuffer(f.read_at(8 * count, table_at - 8 - 8 * count), "<i8")
        starts = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        chosen = np.arange(count) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted)))
        unpack = zstandard.ZstdDecompressor().decompress
        for i in chosen.tolist():
            tokens = unpack(f.read_at(int(table["packed"][i]), int(starts[i])), max_output_size=int(table["size"][i]))
            if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != table["check"][i]:
                raise ValueError(f"{path}: frame {i} is damaged")
            yield int(ids[i]), tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write all documents' token ids to `folder` and return its list of files.

    Each task writes one file of a range of ids; file numbers rise with the
    ids. `end_id` follows each document, so an empty or null text has one id.
    Rows without an id are left out (the format names documents by id); rows
    that share an id each get a frame, in order of their text. `folder` must be
    new, and reachable from all executors. A file appears under its name only
    when complete, so a task that runs again replaces it with the same content.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        pieces, task, out, n_ids = load_pieces(tokenizer), TaskContext.get(), None, 0
        store, at = FileSystem.from_uri(folder)
        part, name = task.partitionId(), f"{at}/part-{task.partitionId():05d}.tokens.zst"
        partial = f"{name}.{task.taskAttemptId()}"
        for batch in batches:
            if out is None:
                store.create_dir(at)
                out = store.open_output_stream(partial)
                file = TokenFileWriter(out)
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = pieces.ids(text) + end
                file.add(number, tokens)
                n_ids += len(tokens) // 4
        if out is not None:
            file.close()
            out.close()
            store.move(partial, name)
            yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name.rpartition('/')[2]}",
                                               "documents": len(file.ids), "n_ids": n_ids}],
                                             pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                        ("documents", pa.int64()), ("n_ids", pa.int64())]))

    rows.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it, over all files.
    """
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.select("part", "path", before.alias("start")).repartitionByRange(max(1, files.count()), "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for number, tokens in read_tokens(file["path"]):
                    rows.append((number, start, len(tokens) // 4, zlib.crc32(tokens)))
                    start += len(tokens) // 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return listed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
