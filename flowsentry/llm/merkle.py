"""A manifest of a corpus: a hash tree over each source's documents, and over the sources, with a proof per document.

Anyone who holds the root can check one document by its proof, without the
rest of the corpus. A node is the SHA-256 of up to 16 nodes below it. The tree
is built in blocks of three levels (4096 nodes), so no task holds a whole
source. Going up, each block is reduced to one node, and these nodes form the
blocks above. Going down, a block is cogrouped with the nodes outside it that
lie on its way to the root; the same task then reduces it again, joins the
inner and outer parts of each proof, and folds each document's digest up to
the root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.order import number_rows
from flowsentry.session import Scratch

ARITY, LEVELS = 16, 3
BLOCK = ARITY ** LEVELS
#: Characters of a digest, and of a run of nodes that share a parent.
NODE = 64
RUN = ARITY * NODE


def digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256, in hex, of the values as text, each after its number of bytes and a colon; null is a dash."""
    texts = [(F.col(f"`{f}`") if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: Sequence[str], n: int) -> list[str]:
    """The levels of a block, from its nodes to the one that stands for it, each as joined digests.

    `n` is the number of nodes that the whole tree has on the block's lowest level.
    """
    levels = ["".join(nodes)]
    while len(levels) <= LEVELS if n > BLOCK else len(levels[-1]) > NODE:
        last = levels[-1]
        levels.append("".join(hashed(last[i:i + RUN]) for i in range(0, len(last), RUN)))
    return levels


def path_of(levels: Sequence[str], place: int) -> list[str]:
    """Level by level, the digests before and after a node among those that share its parent."""
    path = []
    for level in levels[:-1]:
        run, own = place // ARITY * RUN, place * NODE
        path += (level[run:own], level[own + NODE:run + RUN])
        place //= ARITY
    return path


def fold(node: str, path: Sequence[str]) -> str:
    """The root that follows from a node and its path."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = hashed(before + node + after)
    return node


def exchange(nodes: DataFrame, outer: DataFrame, finish: Callable[[pd.DataFrame, list[list[str]], pd.Series], pd.DataFrame], schema: str) -> DataFrame:
    """Cogroup each block's nodes (tree, at, n, node) with its way to the root, and `finish` them with whole paths."""

    def work(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("at", ignore_index=True)
        levels, above = climb(inner["node"].tolist(), int(inner["n"][0])), above.iloc[0]
        return finish(inner, [path_of(levels, i) + list(above["path"]) for i in range(len(inner))], above)

    blocks = nodes.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "at")).applyInPandas(work, schema)


def reduce_blocks(nodes: DataFrame) -> DataFrame:
    """One node for each block of nodes (tree, at, n, node), in the same columns."""

    def work(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["n"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "n": [-(-n // BLOCK)], "node": climb(rows.sort_values("at")["node"].tolist(), n)[-1:]})

    return nodes.select("tree", "at", "n", "node").groupBy("tree", F.expr(f"at div {BLOCK}")).applyInPandas(work, "tree bigint, at bigint, n bigint, node string")


def ways_up(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """For each node (tree, at, n, node): the top of its tree, and its path there."""
    tops = nodes.where("n = 1").select("tree", "at", F.col("node").alias("top"), F.array().cast("array<string>").alias("path"))
    nodes = nodes.where("n > 1")
    if nodes.isEmpty():
        return tops

    def finish(inner: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": inner["tree"], "at": inner["at"], "top": above["top"], "path": paths})

    above = ways_up(scratch.materialize(reduce_blocks(nodes)), scratch)
    return tops.unionByName(exchange(nodes, above, finish, "tree bigint, at bigint, top string, path array<string>"))


def build_manifest(docs: DataFrame, fields: Sequence[str], received: Sequence[str | Column] | None = None,
                   doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Id, source, leaf, subroot, root, proof_sha256, folded_root and verified of every document.

    The leaf is the digest of the document's `fields`, and its source's
    documents, in order of their ids, give the subroot. `proof_sha256` is the
    digest of the proof's nodes. `received` are the same fields as they came
    from elsewhere, by default the document itself: `folded_root` follows from
    them and the proof, and `verified` tells whether it is the root.

    Nulls are values of their own: a null source is a source, a null id comes
    first. Rows with equal ids are ordered by their digests, and equal rows are
    leaves of their own. An empty table gives no rows. A text is hashed in one
    piece, however long, and never leaves Spark's own functions.
    """
    scratch, own = Scratch(docs.sparkSession, "manifest"), F.col(f"`{doc_id}`")
    leaves = docs.select(own.alias("id"), F.col(f"`{source}`").alias("source"), digest(fields).alias("node"),
                         digest(received or fields).alias("received"))
    # written first, since sorting reads its rows twice
    leaves = number_rows(scratch.materialize(leaves), ["source"], ["source", "id", "node", "received"], scratch)
    sources = number_rows(leaves.where("at = 0").select("source"), [], ["source"], scratch).toDF("of", "tree", "n_sources")
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    blocks = scratch.materialize(ways_up(scratch.materialize(reduce_blocks(leaves)), scratch))
    subroots = blocks.where("at = 0").join(sources, "tree").select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.col("n_sources").alias("n"), F.col("top").alias("node"))
    above = ways_up(scratch.materialize(subroots), scratch).select(F.col("at").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    outer = blocks.join(above, "tree").select("tree", "at", "top", "root", F.concat("path", "rest").alias("path"))

    def finish(inner: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"id": inner["id"], "source": inner["source"], "leaf": inner["node"], "subroot": above["top"], "root": above["root"],
                             "proof_sha256": [hashed("".join(p)) for p in paths],
                             "folded_root": [fold(node, p) for node, p in zip(inner["received"], paths, strict=True)]})

    # ids travel as text, since pandas would turn whole numbers with nulls into fractions
    text = leaves.withColumns({"id": F.col("id").cast("string"), "source": F.col("source").cast("string")})
    proved = exchange(text, outer, finish, "id string, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), F.col("source").cast(docs.schema[source].dataType).alias(source),
                         "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
