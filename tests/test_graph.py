"""Graph operators on a hand-made graph and against plain Python traversals."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from flowsentry.operators import graph as G


def _edges(spark, rows):
    df = spark.createDataFrame(rows, "host string, service string, is_attack boolean")
    return G.build_edges(df, F.concat(F.lit("host:"), "host"), F.concat(F.lit("service:"), "service"), F.col("is_attack"))


HAND = [("a", "http", False), ("a", "http", True), ("a", "ftp", False), ("b", "http", False), ("c", "dns", True),
        (None, "http", True), ("d", None, False)]


def test_hand_graph(spark):
    e = _edges(spark, HAND).cache()
    assert e.count() == 4
    assert G.nodes(e).count() == 6
    w = {(r.host, r.service): (r.weight, r.attack_count) for r in e.collect()}
    assert w[("host:a", "service:http")] == (2, 1)
    rates = {(r.host, r.service): r.rate for r in G.edge_rate(e).collect()}
    assert rates[("host:a", "service:http")] == 0.5
    pairs = e.sparkSession.createDataFrame([("service:http", "host:a"), ("host:b", "service:ftp")], "a string, b string")
    look = {(r.a, r.b): (r.weight, r.attack_count, r.rate) for r in G.edge_lookup(e, pairs).collect()}
    assert look == {("service:http", "host:a"): (2, 1, 0.5), ("host:b", "service:ftp"): (0, 0, 0.0)}
    deg = G.degrees(e).cache()
    avg = {r.prefix: (r.nodes, r.avg_degree) for r in G.average_degree(deg).collect()}
    assert avg["host:"] == (3, 4 / 3) and avg["service:"] == (3, 4 / 3)
    assert [r.node for r in G.high_degree_nodes(deg, "host:", 1).collect()] == ["host:a"]
    comps = {r.node: (r.component, r.size) for r in G.components(e).collect()}
    assert comps["host:b"] == ("host:a", 4) and comps["service:dns"] == ("host:c", 2)
    reach = {r.node: r.hops for r in G.reachable(e, "host:z").collect()}
    assert reach == {"host:z": 0}
    reach = {r.node: r.hops for r in G.reachable(e, "host:b").collect()}
    assert reach == {"host:b": 0, "service:http": 1, "host:a": 2, "service:ftp": 3}
    assert G.neighbors(e, ["host:zz"]).count() == 0


def _random_graph(seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(300):
        rows.append((f"h{rnd.randint(0, 120)}", f"s{rnd.randint(0, 60)}", rnd.random() < 0.3))
    # a long chain, so components need many rounds of label passing
    for i in range(40):
        rows.append((f"c{i}", f"cs{i}", False))
        rows.append((f"c{i + 1}", f"cs{i}", False))
    return rows


def test_components_equal_union_find(spark):
    rows = _random_graph(3)
    e = _edges(spark, rows)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, s, _ in rows:
        a, b = find("host:" + h), find("service:" + s)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: (min(m), len(m)) for m in groups.values() for n in m}
    got = {r.node: (r.component, r.size) for r in G.components(e).collect()}
    assert got == want


def test_reachable_equals_bfs(spark):
    rows = _random_graph(5)
    e = _edges(spark, rows)
    adj = collections.defaultdict(set)
    for h, s, _ in rows:
        adj["host:" + h].add("service:" + s)
        adj["service:" + s].add("host:" + h)
    start = "host:c0"
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for n in frontier:
            for m in adj[n]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    nxt.append(m)
        frontier = nxt
    assert {r.node: r.hops for r in G.reachable(e, start).collect()} == dist


def test_ranked_is_a_total_order(spark):
    df = spark.createDataFrame([(f"n{i}", i % 7) for i in range(200)], "node string, degree long")
    got = [(r.rank, r.node) for r in G.ranked(df, [F.desc("degree"), F.asc("node")]).collect()]
    want = sorted([(f"n{i}", i % 7) for i in range(200)], key=lambda t: (-t[1], t[0]))
    assert sorted(got) == [(i + 1, n) for i, (n, _) in enumerate(want)]


def test_a_path_of_any_length_is_followed(spark):
    edges = spark.createDataFrame([(f"h{i}", f"s{i + d}") for i in range(9) for d in (0, 1)], "host string, service string")
    edges = edges.withColumns({"weight": F.lit(1), "attack_count": F.lit(0)})
    found = {r.node.split(":")[-1]: r.hops for r in G.reachable(edges, "h0").collect()}
    assert found["s9"] == 17 and len(found) == 19
