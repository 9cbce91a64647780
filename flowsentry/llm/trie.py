"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A turn's id is 16 bytes of a digest of its role and text, so a conversation is
a byte string, and the trie's nodes are its prefixes of whole turns. Equal
conversations are counted first. The rest are sorted across all partitions,
and each task puts bounded runs of them into adaptive radix trees, which emit a
node at each depth where a turn ends.

A node is complete unless it begins the first or the last string of its run,
since only then can a neighbouring run hold part of it. These two strings go
on to the next round, with what their prefixes have gathered, until one run is
left. So a common opening is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentry.llm.radix import Node, find
from flowsentry.session import Scratch

WIDTH = 16
#: Turns in one radix tree of the first round, and strings in one of the later rounds.
RUN_TURNS, RUN_STRINGS = 50_000, 10_000
#: About how many ids of equal conversations are joined in one list.
LIST_IDS = 4096
NOBODY = sha256(b"").hexdigest()

RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
MADE = """node struct<conv_id:bigint,depth:bigint,parent_conv_id:bigint,n_convs:bigint,n_children:bigint,n_leaves:bigint,
saved_tokens:bigint,ends_sha256:string,parent:binary,self:binary>, string struct<key:binary,sizes:array<int>,
parts:array<struct<depth:int,n:bigint,conv_id:bigint,children:bigint,leaves:bigint,saved:bigint,ends:string>>>"""


class Part(NamedTuple):
    """What a prefix of `depth` turns has gathered so far: conversations, the smallest, children, leaves, savings, and who ends here."""

    depth: int
    n: int = 0
    conv_id: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def plus(self, other: Part) -> Part:
        ids = [i for i in (self.conv_id, other.conv_id) if i is not None]
        return Part(self.depth, self.n + other.n, min(ids, default=None), self.children + other.children, self.leaves + other.leaves,
                    self.saved + other.saved, self.ends or other.ends)


class End:
    """Where a string ends in the tree: the string, the sizes of its turns, and its part; `edge` if it bounds the run."""

    __slots__ = ("key", "sizes", "part", "edge")

    def __init__(self, key: bytes, sizes: list[int], part: Part) -> None:
        self.key, self.sizes, self.part, self.edge = key, sizes, part, False


class Below(NamedTuple):
    """What a place in the tree passes up: the sums of its complete nodes, the topmost of them, a string, and one that bounds the run."""

    sums: Part
    tops: list[dict]
    string: End
    edge: End | None


String = tuple[bytes, list[int], list[Part]]


def prefix_id(key: bytes, depth: int) -> bytes:
    return blake2b(key[:depth * WIDTH], digest_size=WIDTH).digest()


class Run:
    """Strings in ascending order, in one radix tree. `later` if earlier rounds may ask for its nodes."""

    def __init__(self, later: bool) -> None:
        self.root, self.first, self.last, self.turns, self.later = Node(), None, None, 0, later
        self.nodes: list[dict] = []
        self.open: dict[End, list[Part]] = {}

    def add(self, key: bytes, sizes: list[int], parts: list[Part]) -> None:
        """Put in a string with the parts of its prefixes, its own last."""
        for part in parts:
            prefix = key[:part.depth * WIDTH]
            node = find(self.root, prefix)
            if node.end is None:
                node.end = End(prefix, sizes, part)
            else:
                node.end.part = node.end.part.plus(part)
        self.last = node.end
        self.first = self.first or self.last
        self.turns += len(sizes) + 1

    def finish(self, whole: bool) -> Iterator[dict]:
        """All complete nodes, and the strings to pass on; there are none if this run is the `whole` trie."""
        self.first.edge = self.last.edge = not whole
        done: list[Below] = []
        stack = [(self.root, 0, 0, False)]
        while stack:  # from the leaves to the root, without recursion, since a conversation may be long
            node, start, stop, seen = stack.pop()
            below = node.children()
            if not seen:
                stack += [(node, start, stop, True), *((c, stop + 1, stop + 1 + len(c.path), False) for c in below)]
                continue
            found = done[len(done) - len(below):]
            del done[len(done) - len(below):]
            done.append(self.passed_up(node.end, found, start, stop))
        yield from ({"node": n, "string": None} for n in self.nodes)
        for end, parts in self.open.items():
            yield {"node": None, "string": {"key": end.key, "sizes": end.sizes[:len(end.key) // WIDTH], "parts": [p._asdict() for p in reversed(parts)]}}

    def passed_up(self, end: End | None, below: list[Below], start: int, stop: int) -> Below:
        """Go up the path of a node of the tree, and make a node of the trie wherever a turn ends."""
        sums = Part(0)
        for b in below:
            sums = sums.plus(b.sums)
        edge = next((b.edge for b in below if b.edge), end if end is not None and end.edge else None)
        now = Below(sums, [t for b in below for t in b.tops], below[0].string if below else end, edge)
        for depth in range(stop // WIDTH, -(-start // WIDTH) - 1, -1):
            own = end.part if end is not None and depth * WIDTH == stop else Part(depth)
            now = self.turn(own.plus(now.sums)._replace(children=own.children + len(now.tops)), now)
        return now

    def turn(self, part: Part, below: Below) -> Below:
        """One node of the trie: complete, or still open if it begins a string that bounds the run."""
        if below.edge is not None:
            for top in below.tops:
                top["parent"] = prefix_id(below.edge.key, part.depth)
            if part.n or part.children:
                self.open.setdefault(below.edge, []).append(part)
            return Below(Part(0), [], below.string, below.edge)
        string, leaves = below.string, part.leaves if part.children else 1
        saved = part.saved + ((part.n - 1) * string.sizes[part.depth - 1] if part.depth else 0)
        node = dict(conv_id=part.conv_id, depth=part.depth, parent_conv_id=None, n_convs=part.n, n_children=part.children, n_leaves=leaves,
                    saved_tokens=saved, ends_sha256=part.ends or NOBODY, parent=None, self=prefix_id(string.key, part.depth) if self.later else None)
        for top in below.tops:
            top["parent_conv_id"] = part.conv_id
        self.nodes.append(node)
        return Below(Part(0, part.n, part.conv_id, 0, leaves, saved), [node], string, None)


def conversations(rows: Iterable[dict]) -> Iterator[String]:
    """Distinct conversations from sorted lists of those that are equal. The digest of their ids takes one list at a time."""
    for key, lists in groupby(rows, key=lambda r: r["key"]):
        digest, n = sha256(), 0
        for r in lists:
            if not n:
                first = r
            digest.update((("," if n else "") + r["ids"]).encode())
            n += r["n"]
        yield key, first["sizes"], [Part(len(first["sizes"]), n, first["conv_id"], ends=digest.hexdigest())]


def passed_on(rows: Iterable[dict]) -> Iterator[String]:
    """The strings that an earlier round left open."""
    return ((r["key"], r["sizes"], [Part(**p) for p in r["parts"]]) for r in rows)


def run_trees(strings: DataFrame, read: Callable[[Iterable[dict]], Iterator[String]], whole: bool, later: bool) -> DataFrame:
    """Complete nodes and open strings of each partition, whose rows are sorted."""
    limit, made = math.inf if later else RUN_TURNS, StructType.fromDDL(MADE)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        run = Run(later)
        for _, same in groupby(read(r for b in batches for r in b.to_pylist()), key=lambda s: s[0]):
            for string in same:
                run.add(*string)
            if run.turns > limit:
                yield from run.finish(whole)
                run = Run(later)
        if run.first:
            yield from run.finish(whole)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import batched

        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(made)
        for rows in batched(emit(batches), 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, kind))

    return strings.mapInArrow(work, made)


def as_strings(turns: DataFrame, ids: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's id, key and sizes of its turns."""
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(value(role)).cast("string"), F.lit(":"), value(role), value(text)), 256)
    said = F.struct(F.col(f"`{turn}`").alias("turn"), F.substring(digest, 1, 2 * WIDTH).alias("id"), F.char_length(value(text)).alias("size"))
    rows = turns.select(F.col(f"`{conv_id}`").cast("bigint").alias("conv_id"), said.alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(f"`{conv_id}`").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("key"), F.col("said.size").alias("sizes"))


def build_trie(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct opening (role and text of the first `depth` turns) of the conversations, the empty one included.

    conv_id is the smallest id of the n_convs conversations that begin so, and
    parent_conv_id that of the opening one turn shorter. n_children counts the
    openings one turn longer, n_leaves the longest ones below (or itself).
    saved_tokens is what storing each turn below once saves, in characters.
    ends_sha256 is a digest of the ids of the conversations that end here.

    Conversations in `ids` count even if they have no turns. Turns are ordered
    by number, null first, those with equal numbers by their digests, and each
    counts. A null role or text is empty. Turns without a conversation id are
    left out. No conversations give no rows. A text is only hashed and
    measured, and a task holds the ids of one conversation's turns at a time.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    convs = scratch.materialize(as_strings(turns, ids, conv_id, turn, role, text))
    low, high, n = convs.agg(F.min("conv_id"), F.max("conv_id"), F.count("*")).head()
    width = max(1, (high - low + 1) * LIST_IDS // n) if n else 1
    lists = convs.groupBy("key", F.expr(f"conv_id div {width}")).agg(
        F.min("conv_id").alias("conv_id"), F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    made = scratch.materialize(run_trees(lists.repartitionByRange("key").sortWithinPartitions("key", "conv_id"), conversations, False, False))
    rounds = [made]
    while n := (left := made.where("string is not null").select("string.*")).count():
        whole = n <= RUN_STRINGS
        left = left.repartition(1) if whole else left.repartitionByRange(-(-n // RUN_STRINGS), "key")
        made = scratch.materialize(run_trees(left.sortWithinPartitions("key"), passed_on, whole, True))
        rounds.append(made)
    nodes = [r.where("node is not null").select("node.*") for r in rounds]
    every, owners = nodes[0], nodes[0].limit(0)
    for later in nodes[1:]:
        every, owners = every.unionByName(later), owners.unionByName(later)
    owners = owners.select(F.col("self").alias("parent"), F.col("conv_id").alias("owner"))
    waiting = every.where("parent is not null").join(owners, "parent").withColumn("parent_conv_id", F.col("owner"))
    return every.where("parent is null").select(RESULT).unionByName(waiting.select(RESULT))
