"""Removal of lines that repeat an earlier line exactly or nearly, by an exact set-similarity join.

A line's tokens are its runs of five words, lower-case and without signs (a
shorter line is one token). Two lines match if the Jaccard similarity of their
token sets is at least 0.8. Tokens are ordered by rarity over all
documents; lines that match must then share one of their first few tokens, at
places and with set sizes that leave room for the similarity. Only such pairs
are compared, on their whole token sets.

Equal lines are one line from the start. Large groups of near copies mostly
match the earliest line that shares a rare token, so this line is tried first,
and only lines that it doesn't settle are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flowsentry.llm.textmap import WORD_BYTES, chunks, map_texts, per_worker, row_key, without_spans
from flowsentry.session import Scratch

WORDS = 5
#: Token counts are kept for this many groups of tokens; all lines use them alike, so they steer the cost only. With too few
#: groups, rare and common tokens look alike, and lines that share common ones are compared in vain.
GROUP_BITS = 20
#: Rows that hold these counts have this many each.
COUNTS_PER_ROW = 1 << 14
#: A line's sketch has this many 64-bit words; a bit tells whether an odd number of the line's tokens fall on it.
SKETCH_WORDS = 8
CHUNK_BYTES = 1 << 20
LINE_BYTES = bytes(10 if b == 10 else c for b, c in enumerate(WORD_BYTES))
#: Odd multipliers of polynomial hashes.
BYTE_STEP, WORD_STEP, OTHER_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F
KEY = ["__id", "__hash"]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def powers(step: int, n: int) -> np.ndarray:
    """step ** 0 .. n - 1, modulo 2 ** 64."""
    made = np.full(n, step, np.uint64)
    made[:1] = 1
    return np.multiply.accumulate(made)


class Lines(NamedTuple):
    """The lines with words of some texts: their text's number, bytes (with the newline), words, and hashes of all words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    count: np.ndarray
    words: np.ndarray


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` or more powers of the byte step, and of its inverse. Only the tables for usual chunks are kept."""
    make = lambda size: (powers(BYTE_STEP, size), powers(pow(BYTE_STEP, -1, 1 << 64), size))
    return make(n) if n > 2 * CHUNK_BYTES else per_worker("line-powers", lambda: make(2 * CHUNK_BYTES))


def read_lines(texts: Sequence[bytes]) -> Lines:
    """Find and hash all words at once: a word's hash is a difference of running sums over the bytes."""
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(LINE_BYTES), np.uint8)
    step, back = power_tables(len(data))
    sums = np.multiply(data, step[:len(data)], dtype=np.uint64)
    np.cumsum(sums, out=sums)
    letter = data > 32
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    edges = np.concatenate(([0], edges)) if letter[:1].any() else edges
    begin, end = edges[::2], edges[1::2]
    before = sums[begin - 1]
    before[begin == 0] = 0
    words = mixed((sums[end - 1] - before) * back[begin] + (end - begin).astype(np.uint64))
    newlines = np.flatnonzero(data == 10)
    last = np.searchsorted(begin, newlines)  # words up to each line's end
    count = np.diff(last, prepend=0)
    line = np.flatnonzero(count)
    count, last = count[line], last[line]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts = np.concatenate(([0], newlines + 1))[line]
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(newlines[line] + 1, offsets[text + 1] - 1)
    return Lines(text, starts - offsets[text], ends - offsets[text], last - count, count, words)


def token_group(token: np.ndarray) -> np.ndarray:
    return (token >> np.uint64(64 - GROUP_BITS)).astype(np.int64)


def tokens_of(lines: Lines, rarity: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(line number, token) of all tokens. With `rarity`, each line's distinct tokens, the rarest first."""
    token, runs = np.zeros(len(lines.words), np.uint64), max(len(lines.words) - WORDS + 1, 0)
    for k in range(WORDS):
        token[:runs] = token[:runs] * np.uint64(WORD_STEP) + lines.words[k:k + runs]
    for n in range(1, WORDS):  # lines of fewer words
        first = lines.first[lines.count == n]
        token[first] = 0
        for k in range(n):
            token[first] = token[first] * np.uint64(WORD_STEP) + lines.words[first + k]
    own = np.maximum(lines.count - WORDS + 1, 1)
    line = np.repeat(np.arange(len(own)), own)
    token = mixed(token[np.arange(len(line)) + np.repeat(lines.first - np.cumsum(own) + own, own)])
    if rarity is None:
        return line, token
    # a token's number begins with how common it is, so that numbers order tokens by rarity
    token = rarity[token_group(token)].astype(np.uint64) << np.uint64(55) | token >> np.uint64(9)
    order = np.argsort(line.astype(np.uint64) << np.uint64(44) | token >> np.uint64(20))
    if len(own) >> 20 or np.any((line[order[1:]] == line[order[:-1]]) & (token[order[1:]] < token[order[:-1]])):
        order = np.lexsort((token, line))  # the short keys don't tell all tokens apart
    line, token = line[order], token[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (token[1:] != token[:-1])
    return line[new], token[new].view(np.int64)


def listed(counts: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.ListArray:
    """Lists of structs, `counts` rows in each."""
    rows = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), rows)


def packed(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Binary rows with the bytes of `counts` values in each, which move faster than arrays."""
    ends = np.concatenate(([0], np.cumsum(counts))) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.tobytes())])


def unpacked(rows: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """(row number, value) of all values in packed rows."""
    values = np.frombuffer(b"".join(rows.to_pylist()), kind)
    return np.repeat(np.arange(len(rows)), pa.compute.binary_length(rows).to_numpy() // values.itemsize), values


def line_places(lines: Lines, texts: Sequence[bytes]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Lines per text, and each line's identity (two hashes of its words) and place."""
    place = np.arange(len(lines.words)) - np.repeat(lines.first, lines.count)
    made = {}
    for name, step in (("line", WORD_STEP), ("check", OTHER_STEP)):
        terms = lines.words * powers(step, int(lines.count.max(initial=0)) + 1)[place]
        sums = np.add.reduceat(terms, lines.first) if len(terms) else terms
        made[name] = mixed(sums + lines.count.astype(np.uint64)).view(np.int64)
    made |= {"start": lines.start.astype(np.int32), "end": lines.end.astype(np.int32)}
    return np.bincount(lines.text, minlength=len(texts)), made


def lines_and_rarity(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, np.ndarray]:
    """Every line with words (identity and place), and the logarithm of how often each group of tokens occurs in all documents.

    Both come from one pass over the texts. The counts are a table of fixed size, which every task adds as its last rows.
    """
    schema = StructType([*(StructField(c, docs.schema[c].dataType) for c in KEY),
                         *StructType.fromDDL("line bigint, check bigint, start int, end int, counts binary")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << GROUP_BITS, np.int64), None
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                lines = read_lines(texts)
                total += np.bincount(token_group(tokens_of(lines, None)[1]), minlength=len(total))
                places = {c: part.column(c).take(pa.array(lines.text)) for c in KEY} | line_places(lines, texts)[1]
                rows = pa.RecordBatch.from_pydict(places | {"counts": pa.nulls(len(lines.text), pa.binary())})
                yield rows
        if rows is not None:
            first = np.arange(0, len(total), COUNTS_PER_ROW)
            counts = packed(np.full(len(first), COUNTS_PER_ROW), np.minimum(total, 0xFFFFFFFF).astype(np.uint32))
            empty = {c: pa.nulls(len(first), rows.column(c).type) for c in rows.schema.names}
            yield pa.RecordBatch.from_pydict(empty | {"start": pa.array(first, pa.int32()), "counts": counts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, counts in zip(batch.column("start").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[first] = total.get(first, 1.0) + np.frombuffer(counts, np.uint32)
        made = [(4 * np.log2(t)).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_pydict({"start": pa.array(total, pa.int32()), "rarity": pa.array(made, pa.binary())})

    made = scratch.materialize(docs.select(*KEY, "text").mapInArrow(read, schema))
    rarity = np.zeros(1 << GROUP_BITS, np.uint8)
    counted = made.where("counts is not null").select("start", "counts").repartition("start")
    for r in counted.mapInArrow(add, "start int, rarity binary").collect():
        rarity[r.start:r.start + COUNTS_PER_ROW] = np.frombuffer(r.rarity, np.uint8)
    return made.where("counts is null").drop("counts"), rarity


def with_rarest_tokens(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Every line with words: identity, place, number of distinct tokens and the first of them."""

    def work(texts: list[bytes]) -> list[pa.Array]:
        lines = read_lines(texts)
        counts, made = line_places(lines, texts)
        line, token = tokens_of(lines, rarity)
        size = np.bincount(line, minlength=len(lines.first))
        begin = np.cumsum(size) - size
        taken = size - -(-4 * size // 5) + 1  # lines that match share a token among these
        chosen = np.arange(len(line)) - begin[line] < taken[line]
        return [listed(counts, **made, size=size.astype(np.int32), tokens=packed(taken, token[chosen]))]

    kind = "lines array<struct<line:bigint,check:bigint,start:int,end:int,size:int,tokens:binary>>"
    return map_texts(docs, "text", KEY, "made", kind, work, CHUNK_BYTES).select(*KEY, F.inline("made.lines"))


def sketches(line: np.ndarray, token: np.ndarray) -> pa.ListArray:
    """The sketch of each line, from the line numbers, in order, and tokens of all."""
    first = np.flatnonzero(np.diff(line, prepend=-1))
    bit, word = np.int64(1) << (token & 63), (token >> 6) % SKETCH_WORDS
    made = np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, 0), first) for w in range(SKETCH_WORDS)], axis=1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * SKETCH_WORDS, pa.int32()), pa.array(made.ravel()))


def token_sets(docs: DataFrame) -> DataFrame:
    """All tokens, by 32 bits of their hashes and in their order, and the sketches of the lines that column `asked` (start, number) names."""

    def work(texts: list[bytes], asked: list) -> list[pa.Array]:
        numbers = [r["number"] for rows in asked for r in rows]
        own = [t[r["start"]:(t.find(b"\n", r["start"]) + 1 or len(t) + 1) - 1] for t, rows in zip(texts, asked, strict=True) for r in rows]
        line, token = tokens_of(read_lines(own), None)
        found = np.sort(line << 32 | (token >> np.uint64(9)).astype(np.uint32))
        found = found[np.diff(found, prepend=-1) != 0]
        tokens = packed(np.bincount(found >> 32, minlength=len(own)), found.astype(np.uint32))
        return [listed(np.array([len(rows) for rows in asked], np.int64), number=pa.array(numbers, pa.int64()), tokens=tokens,
                       sketch=sketches(found >> 32, found & 0xFFFFFFFF))]

    kind = "lines array<struct<number:bigint,tokens:binary,sketch:array<bigint>>>"
    return map_texts(docs, "text", KEY, "made", kind, work, CHUNK_BYTES, also=["asked"]).select(F.inline("made.lines"))


def token_places(lines: DataFrame) -> DataFrame:
    """A row (number, place, token) for each token that the lines' column `tokens` packs."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, token = unpacked(batch.column("tokens"), np.int64)
            place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(batch)))[row]
            number = batch.column("number").to_numpy()[row]
            yield pa.RecordBatch.from_pydict({"number": number, "place": place.astype(np.int32), "token": token})

    return lines.select("number", "tokens").mapInArrow(spread, "number bigint, place int, token bigint")


def shared_tokens(places: DataFrame) -> DataFrame:
    """The places (token, number, and others) of tokens that several lines have.

    Rows are sorted by token and looked at next to each other, so a common
    token needs no memory, and every place moves once.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, repeated = None, False  # a batch's last row waits for the next row
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            token = rows.column("token").to_numpy()
            same = token[1:] == token[:-1]
            several = np.concatenate(([repeated], same)) | np.concatenate((same, [False]))
            yield rows.filter(pa.array(np.append(several[:-1], False)))
            held, repeated = rows.slice(len(token) - 1), bool(several[-1])
        if repeated:
            yield held

    return places.repartition("token").sortWithinPartitions("token").mapInArrow(keep, places.schema)


def may_match(a: str, b: str) -> Column:
    """Whether two lines that share a token can reach the similarity: by size, by all tokens from
    this one on, and by the tokens before it that other lines have too (`before`)."""
    size, place = (lambda x: F.col(f"{x}.size")), (lambda x: F.col(f"{x}.place"))
    most = F.least(size(a) - place(a), size(b) - place(b)) + F.least(F.col(f"{a}.before"), F.col(f"{b}.before"))
    return (5 * F.least(size(a), size(b)) >= 4 * F.greatest(size(a), size(b))) & (9 * most >= 4 * (size(a) + size(b)))


def sketches_allow(a: str, b: str) -> Column:
    """Whether the sketches of two lines leave room for the similarity. They differ in no more bits than the lines do in tokens."""
    bits = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)]
    return 9 * sum(bits[1:], bits[0]) <= F.col(f"{a}.size") + F.col(f"{b}.size")


def matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines of pairs (number, earlier) that truly reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (row, token), (other_row, other) = (unpacked(batch.column(c), np.uint32) for c in ("tokens", "others"))
            merged = np.sort(np.concatenate((row << 32 | token, other_row << 32 | other)), kind="stable")  # quick, as both are in order
            shared = merged[1:][merged[1:] == merged[:-1]] >> 32
            n, own, others = (np.bincount(x, minlength=len(batch)) for x in (shared, row, other_row))
            yield batch.select(["number"]).filter(pa.array(9 * n >= 4 * (own + others)))

    sets = sets.select("number", "tokens")
    both = pairs.distinct().join(sets.toDF("earlier", "others"), "earlier").join(sets, "number")
    return both.select("number", "tokens", "others").mapInArrow(compare, "number bigint").distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte spans (__id, __hash, start, end) of the lines to remove."""
    scratch = Scratch(docs.sparkSession, "lines")
    keyed = docs.select(*row_key(doc_id, text), F.col(f"`{text}`").cast("string").alias("text"))
    (lines, rarity), at = lines_and_rarity(keyed, scratch), F.struct(*KEY, "start")
    firsts = with_rarest_tokens(keyed, rarity).groupBy("line", "check").agg(
        F.min(F.struct(*KEY, "start", "size", "tokens")).alias("at"), (F.count("*") > 1).alias("repeated"))
    firsts = scratch.materialize(firsts.select(F.monotonically_increasing_id().alias("number"), "line", "check", "repeated", "at.*"))

    shared = scratch.materialize(shared_tokens(token_places(firsts)))
    found = firsts.select("number", "line", "check", "size", *KEY, "start").join(shared.select("number").distinct(), "number")
    found = scratch.materialize(found)
    repeated = scratch.materialize(firsts.where("repeated").select("line", "check", at.alias("first")))
    scratch.drop(firsts)
    asked = found.groupBy(*KEY).agg(F.collect_list(F.struct("start", "number")).alias("asked"))
    texts = keyed.toDF("id", "hash", "text").join(asked, F.col("id").eqNullSafe(F.col("__id")) & (F.col("hash") == F.col("__hash")))
    sets = scratch.materialize(token_sets(texts))
    if sets.count() > found.count():  # documents that stand in several rows
        several, sets = sets, scratch.materialize(sets.dropDuplicates(["number"]))
        scratch.drop(several)

    # a line has few rare tokens, so its list is short
    ranked = shared.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("rare")).join(found, "number")
    ranked = ranked.select(at.alias("at"), "number", "size", F.posexplode("rare").alias("before", "rare"))
    placed = scratch.materialize(ranked.select("rare.token", F.struct("at", "number", "size", "rare.place", "before").alias("own")))
    groups = placed.groupBy("token").agg(F.min("own").alias("lead"), F.min("own.size").alias("least"))
    # a place from which not even the smallest line with this token can be reached pairs with none
    most = 9 * (F.col("own.size") - F.col("own.place") + F.col("own.before"))
    led = placed.join(groups, "token").where(most >= 4 * F.col("own.size") + F.greatest(4 * F.col("least"), 3.2 * F.col("own.size"))).drop("least")
    with_lead = scratch.materialize(led.where(F.col("own.number") != F.col("lead.number")))
    early = with_lead.where(may_match("own", "lead"))
    settled = scratch.materialize(matching(early.select("own.number", F.col("lead.number").alias("earlier")), sets))
    # the others are compared with all earlier lines but the first, which they don't match
    led = with_lead.select("token", "own", "own.number").join(sets.select("number", "sketch"), "number")
    rest = led.join(settled, "number", "left_anti").select("token", "own", "sketch")
    pairs = rest.join(led.select("token", F.col("own").alias("other"), F.col("sketch").alias("other_sketch")), "token").where(
        (F.col("other.at") < F.col("own.at")) & may_match("own", "other") & sketches_allow("own", "other"))
    late = matching(pairs.select("own.number", F.col("other.number").alias("earlier")), sets)
    gone = settled.unionByName(late).join(found, "number").select("line", "check")
    # a line that matches another goes everywhere, any other repeated line stays at its first place
    targets = scratch.materialize(repeated.unionByName(gone, allowMissingColumns=True))
    scratch.drop(shared, found, repeated, sets, placed, with_lead, settled)

    return lines.join(targets, ["line", "check"]).where(F.col("first").isNull() | (F.col("first") != at)).select(*KEY, "start", "end")


def remove_repeated_lines(docs: DataFrame, keep: Sequence[str], doc_id: str = "doc_id", text: str = "text", name: str = "cut") -> DataFrame:
    """The columns `keep` of every document and the struct `name`: kept, n_bytes, n_removed, n_spans.

    `kept` is the text as UTF-8 bytes without the lines that match an earlier
    one, in order of document id and place, whether or not that one is removed
    itself. A removed line goes with its newline; lines without words stay. A
    null text is empty. Rows that agree in id and text are one document and get
    the same result; rows without an id come first.
    """
    return without_spans(docs, repeated_lines(docs, doc_id, text), keep, doc_id, text, name)
