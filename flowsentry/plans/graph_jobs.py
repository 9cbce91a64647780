"""Graph jobs: the host-service graph of a capture and its analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.labels import is_attack
from flowsentry.operators import graph as G
from flowsentry.operators.keys import surrogate_key, with_position
from flowsentry.session import Scratch
from flowsentry.sources.tables import TEST_CAPTURE, read_capture

SURROGATE_MODULUS = 12000
SURROGATE_PREFIX = G.HOST_PREFIX + "sim_"


def host_node(ip: str = "src_ip"):
    return F.concat(F.lit(G.HOST_PREFIX), F.col(ip))


def service_node(service: str = "service"):
    return F.concat(F.lit(G.SERVICE_PREFIX), F.col(service))


def capture_edges(df: DataFrame) -> DataFrame:
    """Edges keyed by source host and service; attacks from the true label."""
    return G.build_edges(df, host_node(), service_node(), is_attack("label"))


def surrogate_edges(df: DataFrame, modulus: int = SURROGATE_MODULUS) -> DataFrame:
    """Edges on position-based hosts 'host:sim_' || (row_id mod n), for keyless data."""
    rows = with_position(df.select("conn_id", "service", "label"), "conn_id", "row_id")
    return G.build_edges(rows, surrogate_key("row_id", SURROGATE_PREFIX, modulus), service_node(),
                         is_attack("label"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_edges(read_capture(spark, data_dir))


def _written(edges: DataFrame) -> DataFrame:
    """The edges as a table, for jobs that read them several times."""
    return Scratch(edges.sparkSession, "edges").materialize(edges)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per host and service with connection and attack counts."""
    return _edges(spark, data_dir)


def edge_attack_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack share of each edge."""
    return G.edge_rate(_edges(spark, data_dir))


def edge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-graph weight and attack count of every (service, host) pair seen in the test capture."""
    test = read_capture(spark, data_dir, TEST_CAPTURE).filter(F.col("src_ip").isNotNull() & F.col("service").isNotNull())
    pairs = test.select(service_node().alias("a"), host_node().alias("b")).distinct()
    return G.edge_lookup(_edges(spark, data_dir), pairs)


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes and their kind."""
    return G.nodes(_edges(spark, data_dir))


def graph_neighbors(spark: SparkSession, data_dir: str,
                    requested: Sequence[str] = ("host:10.250.0.9", "service:ftp", "host:0.0.0.0")) -> DataFrame:
    """Adjacent nodes of requested nodes."""
    return G.neighbors(_edges(spark, data_dir), requested)


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-neighbour count of every node."""
    return G.degrees(_edges(spark, data_dir))


def high_degree_nodes(spark: SparkSession, data_dir: str, prefix: str = G.HOST_PREFIX,
                      threshold: int = 5) -> DataFrame:
    """Nodes with a prefix and degree above a threshold, highest first."""
    return G.high_degree_nodes(G.degrees(_edges(spark, data_dir)), prefix, threshold)


def top_scanner_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hosts of highest degree: port-scan candidates."""
    return G.top_nodes(G.degrees(_edges(spark, data_dir)), G.HOST_PREFIX, k)


def average_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean degree of host nodes and of service nodes."""
    return G.average_degree(G.degrees(_edges(spark, data_dir)))


def reachable_nodes(spark: SparkSession, data_dir: str, start: str = "service:telnet") -> DataFrame:
    """Nodes reachable from a start node, with shortest hop counts."""
    return G.reachable(_edges(spark, data_dir), start)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with its component (smallest node name) and component size."""
    return G.components(_written(_edges(spark, data_dir)))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, edges, mean degrees, component count and largest component."""
    edges = _written(_edges(spark, data_dir))
    return G.summary(edges, G.components(edges))


def surrogate_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees and components of the graph on position-based surrogate hosts."""
    edges = _written(surrogate_edges(read_capture(spark, data_dir)))
    deg = G.degrees(edges).select("node", "degree")
    return G.components(edges).join(deg, "node").select("node", "degree", "component", "size")


def graph_analysis_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Surrogate-host graph: one summary row, then the k highest-degree hosts."""
    edges = _written(surrogate_edges(read_capture(spark, data_dir)))
    summ = G.summary(edges, G.components(edges))
    nulls = {c: F.lit(None).cast(t) for c, t in [("rank", "int"), ("host", "string"), ("degree", "long"),
                                                 ("nodes", "long"), ("host_avg_degree", "double"),
                                                 ("service_avg_degree", "double"), ("components", "long"),
                                                 ("largest_component", "long")]}
    head = summ.select(F.lit("summary").alias("kind"), nulls["rank"].alias("rank"), nulls["host"].alias("host"),
                       nulls["degree"].alias("degree"), "nodes", "host_avg_degree", "service_avg_degree",
                       "components", "largest_component")
    top = G.top_nodes(G.degrees(edges), G.HOST_PREFIX, k).select(
        F.lit("top_host").alias("kind"), "rank", F.col("node").alias("host"), "degree",
        *[nulls[c].alias(c) for c in ["nodes", "host_avg_degree", "service_avg_degree", "components",
                                      "largest_component"]])
    return head.unionByName(top)
