"""The host-service graph: edges, nodes, degrees, traversal and components.

The graph is undirected and bipartite. Edges are built by one grouped
aggregate, so repeated connections collapse map-side before any shuffle.
Loops (reachability, components) are driver-controlled sequences of
distributed joins; each round is written to the job's folder under the shared
checkpoint root and read back, so the lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import Scratch, checkpoint_root

HOST_PREFIX = "host:"
SERVICE_PREFIX = "service:"


def build_edges(df: DataFrame, host: Column, service: Column, attack: Column) -> DataFrame:
    """One edge per (host node, service node): weight = rows, attack_count.

    Rows with a null host or service are left out; a null attack flag counts
    as not an attack.
    """
    return (df.select(host.alias("host"), service.alias("service"), F.coalesce(attack, F.lit(False)).alias("_att"))
            .filter(F.col("host").isNotNull() & F.col("service").isNotNull())
            .groupBy("host", "service")
            .agg(F.count(F.lit(1)).alias("weight"), F.count_if(F.col("_att")).alias("attack_count")))


def edge_rate(edges: DataFrame) -> DataFrame:
    """Attack share of each edge, 0.0 for a zero weight."""
    return edges.select("host", "service", F.coalesce(
        F.try_divide(F.col("attack_count").cast("double"), F.col("weight")), F.lit(0.0)).alias("rate"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: (node, neighbor)."""
    fwd = edges.select(F.col("host").alias("node"), F.col("service").alias("neighbor"))
    back = edges.select(F.col("service").alias("node"), F.col("host").alias("neighbor"))
    return fwd.unionByName(back)


def node_kind(node: Column) -> Column:
    return F.when(node.startswith(HOST_PREFIX), F.lit("host")).when(node.startswith(SERVICE_PREFIX), F.lit("service"))


def nodes(edges: DataFrame) -> DataFrame:
    """Distinct nodes with their kind."""
    hosts = edges.select(F.col("host").alias("node"), F.lit("host").alias("kind"))
    services = edges.select(F.col("service").alias("node"), F.lit("service").alias("kind"))
    return hosts.unionByName(services).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Distinct-neighbour count of every node, with its kind."""
    hosts = edges.groupBy(F.col("host").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    services = edges.groupBy(F.col("service").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return (hosts.withColumn("kind", F.lit("host"))
            .unionByName(services.withColumn("kind", F.lit("service")))
            .select("node", "kind", "degree"))


def neighbors(edges: DataFrame, requested: Sequence[str]) -> DataFrame:
    """Adjacent nodes of the requested nodes; unknown nodes give no rows."""
    return adjacency(edges).filter(F.col("node").isin(list(requested))).distinct()


def edge_lookup(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weight, attack count and rate of node pairs (a, b) in either order; 0 when absent."""
    lo, hi = F.least(F.col("host"), F.col("service")), F.greatest(F.col("host"), F.col("service"))
    keyed = edges.select(lo.alias("_lo"), hi.alias("_hi"), "weight", "attack_count")
    req = pairs.select("a", "b", F.least("a", "b").alias("_lo"), F.greatest("a", "b").alias("_hi"))
    joined = req.join(keyed, ["_lo", "_hi"], "left")
    weight = F.coalesce(F.col("weight"), F.lit(0)).cast("long")
    attacks = F.coalesce(F.col("attack_count"), F.lit(0)).cast("long")
    return joined.select("a", "b", weight.alias("weight"), attacks.alias("attack_count"),
                         F.coalesce(F.try_divide(attacks.cast("double"), weight), F.lit(0.0)).alias("rate"))


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in a total order, without a single-partition window.

    Rows are range-partitioned and sorted, then checkpointed so the partition
    bounds are fixed; each row's rank is its partition's offset plus its index
    within the partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint())
    offsets = (laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", "_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (laid.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + F.lit(1))
            .drop("_pid", "_mid", "_off"))


def high_degree_nodes(deg: DataFrame, prefix: str, threshold: int) -> DataFrame:
    """Nodes with the prefix and degree strictly above the threshold, ranked by
    degree descending then node ascending."""
    picked = deg.filter(F.col("node").startswith(prefix) & (F.col("degree") > F.lit(threshold)))
    return ranked(picked.select("node", "degree"), [F.desc("degree"), F.asc("node")]).select("rank", "node", "degree")


def top_nodes(deg: DataFrame, prefix: str, k: int) -> DataFrame:
    """The k nodes with the prefix of highest degree, ties by name."""
    top = deg.filter(F.col("node").startswith(prefix)).orderBy(F.desc("degree"), F.asc("node")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("node"))).cast("int").alias("rank"),
                      "node", "degree")


def average_degree(deg: DataFrame, prefixes: Sequence[str] = (HOST_PREFIX, SERVICE_PREFIX)) -> DataFrame:
    """Node count and mean degree per prefix; 0 nodes and 0.0 when none."""
    spark = deg.sparkSession
    prefix = F.lit(None).cast("string")
    for p in reversed(list(prefixes)):
        prefix = F.when(F.col("node").startswith(p), F.lit(p)).otherwise(prefix)
    per = (deg.withColumn("prefix", prefix).filter(F.col("prefix").isNotNull()).groupBy("prefix")
           .agg(F.count(F.lit(1)).alias("nodes"), F.avg("degree").alias("avg_degree")))
    wanted = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    return (F.broadcast(wanted).join(per, "prefix", "left")
            .select("prefix", F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"),
                    F.coalesce("avg_degree", F.lit(0.0)).alias("avg_degree")))


def reachable(edges: DataFrame, start: str) -> DataFrame:
    """Nodes reachable from ``start`` with their shortest hop count; the
    start is included even when it is not in the graph.

    A neighbour of the current hop's nodes lies in the previous, the current
    or the next hop, so each round compares with two hops only.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "reachable")
    adj = scratch.materialize(adjacency(edges))
    hops = [scratch.materialize(spark.createDataFrame([(start, 0)], "node string, hops int"))]
    while not hops[-1].isEmpty():
        near = hops[-1].unionByName(hops[-2]) if len(hops) > 1 else hops[-1]
        found = hops[-1].join(adj, "node").select(F.col("neighbor").alias("node")).distinct()
        hops.append(scratch.materialize(found.join(near, "node", "left_anti").withColumn("hops", F.lit(len(hops)))))
    return spark.read.parquet(*[scratch.path(h) for h in hops])


def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct directed pairs in both directions, without self loops."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
    out = e.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    low = e.filter(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("_m"))
    to_min = low.join(m, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    self_min = m.select("u", F.col("_m").alias("v"))
    return _undirected(to_min.unionByName(self_min))


def components(edges: DataFrame) -> DataFrame:
    """Connected components: node, component (the smallest node name in it) and size.

    Hosts only ever meet at services, so each host's services are linked to
    the smallest of them, and the rounds of large-star and small-star run on
    this small graph of services. Hosts then take the component of any of
    their services; no round touches the edges themselves.
    """
    scratch = Scratch(edges.sparkSession, "components")
    lead = scratch.materialize(edges.groupBy("host").agg(F.min("service").alias("service")))
    e = scratch.materialize(_undirected(edges.select("host", F.col("service").alias("u"))
                                        .join(lead.select("host", F.col("service").alias("v")), "host").select("u", "v")))
    changed = True
    while changed:
        nxt = scratch.materialize(_small_star(_large_star(e)))
        diff = (nxt.withColumn("_new", F.lit(True)).join(e.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
                .filter(F.col("_new").isNull() | F.col("_old").isNull()))
        changed = not diff.isEmpty()
        scratch.drop(e)
        e = nxt
    label = e.groupBy(F.col("u").alias("service")).agg(F.least(F.col("u"), F.min("v")).alias("root"))
    every = (lead.select(F.col("host").alias("node"), "service")
             .unionByName(edges.select(F.col("service").alias("node"), "service").distinct()))
    rooted = every.join(label, "service", "left").select("node", F.coalesce("root", "service").alias("root"))
    named = rooted.groupBy("root").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return rooted.join(named, "root").select("node", "component", "size")


def summary(edges: DataFrame, comps: DataFrame) -> DataFrame:
    """Nodes, edges, mean degree per kind, component count, largest component."""
    deg = degrees(edges)
    by_kind = deg.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.avg(F.when(F.col("kind") == "host", F.col("degree"))), F.lit(0.0)).alias("host_avg_degree"),
        F.coalesce(F.avg(F.when(F.col("kind") == "service", F.col("degree"))), F.lit(0.0)).alias("service_avg_degree"),
    )
    n_edges = edges.select(F.count(F.lit(1))).scalar()
    per_comp = comps.select("component", "size").distinct().select(F.struct(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.max("size"), F.lit(0)).cast("long").alias("largest"))).scalar()
    return by_kind.select("nodes", n_edges.alias("edges"), "host_avg_degree", "service_avg_degree",
                          per_comp.getField("n").alias("components"), per_comp.getField("largest").alias("largest_component"))
