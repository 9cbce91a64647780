"""Results of jobs that no reference SQL states."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from flowsentry.functions.features import VECTOR_COLUMNS
from flowsentry.operators import profile as P
from flowsentry.plans import bayes_jobs, graph_jobs, mlp_jobs, profile_jobs, rule_jobs, session_jobs
from flowsentry.schema import CAPTURE_SCHEMA


@pytest.fixture(scope="module")
def capture(sf0001):
    return sorted(pq.read_table(os.path.join(sf0001, "conn_log.parquet"), columns=["conn_id", "src_ip", "service", "label"]).to_pylist(), key=lambda r: r["conn_id"])


def test_approximate_counts_are_close(spark, sf0001, capture):
    services, hosts = {}, {}
    for r in capture:
        hosts.setdefault(r["service"], set())
        if r["src_ip"] is not None:
            services.setdefault(r["src_ip"], set()).add(r["service"])
            hosts[r["service"]].add(r["src_ip"])
    degree = {r.src_ip: r.approx_services for r in profile_jobs.approx_host_degree(spark, sf0001).collect()}
    reach = {r.service: r.approx_hosts for r in profile_jobs.approx_service_reach(spark, sf0001).collect()}
    for estimates, true in ((degree, services), (reach, hosts)):
        assert estimates.keys() == true.keys()
        assert all(abs(estimates[k] - len(v)) <= 0.2 * len(v) for k, v in true.items())
        assert sum(abs(estimates[k] - len(v)) <= 0.05 * len(v) for k, v in true.items()) >= 0.95 * len(true)


def test_small_groups_get_small_sketches(spark, capsys):
    rows = spark.range(60000).selectExpr("id div 3 as host", "if(id = 0, '', cast(id as string)) as service")
    counts = P.approx_distinct_per(rows, "host", "service")
    assert counts.where("approx <> 3").count() == 0
    counts.explain()
    assert "ObjectHashAggregate" in capsys.readouterr().out  # no buffer of full size per group


def test_copies_are_dropped_where_they_meet(spark, capsys):
    records = [(None, "http", 0.5), (1, None, None), (2, "", float("nan")), (3, "smtp", -0.0), (4, "ftp", 1.0)]
    df = spark.createDataFrame(records[:4] * 2 + records, "conn_id long, service string, rate double").repartition(3)
    kept = P.dedupe(df)
    assert kept.columns == df.columns
    assert sorted(str(tuple(r)) for r in kept.collect()) == sorted(map(str, records))
    assert P.dedupe(df.limit(0)).count() == 0
    P.dedupe(spark.range(9).selectExpr("id div 2 as conn_id", "cast(id as string) as service")).explain()
    before_shuffle = capsys.readouterr().out.split("Exchange")[1]
    assert "Sort" not in before_shuffle  # it would hold a whole input split


def test_leaked_records_are_counted_once(spark, tmp_path, capsys):
    nan, columns = float("nan"), "conn_id long, duration double, service string, src_bytes long, label string, hot int"
    train = [(1, 0.0, "http", 5, "normal.", 1), (2, 0.0, "http", 5, " normal", 2), (3, nan, None, None, None, 3)]
    test = [(1, -0.0, "http", 5, "normal", 4), (2, nan, None, None, None, 5), (3, 0.0, "HTTP", 5, "normal", 6), (4, None, "http", 5, "normal.", None)]
    for name, rows in (("conn_log", train), ("holdout_log", test)):
        spark.createDataFrame(rows + rows[:3], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    written = lambda: set(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "clean-test-capture-*", "holdout_log.parquet")))
    before = written()
    found = profile_jobs.holdout_leakage(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 2), (2, 1), (3, 0), (4, 0)]
    found.explain()
    assert "Exchange" not in capsys.readouterr().out  # the result is read back, not joined again
    clean = spark.read.parquet(*written() - before)
    assert clean.columns == CAPTURE_SCHEMA.names
    assert sorted(r.conn_id for r in clean.collect()) == [3, 4]


def components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        root[find(a)] = find(b)
    groups = {}
    for x in list(root):
        groups.setdefault(find(x), set()).add(x)
    return list(groups.values())


def test_graph_figures(spark, sf0001, capture):
    edges = {("host:" + r["src_ip"], "service:" + r["service"]) for r in capture if r["src_ip"] is not None}
    groups = components(edges)
    found = graph_jobs.graph_summary(spark, sf0001).head()
    assert (found.nodes, found.edges, found.components, found.largest_component) == (sum(map(len, groups)), len(edges), len(groups), max(map(len, groups)))
    assert found.host_avg_degree == pytest.approx(len(edges) / len({h for h, _ in edges}))


def test_surrogate_graph(spark, sf0001, capture):
    edges = {(f"host:sim_{i % graph_jobs.SURROGATE_MODULUS}", "service:" + r["service"]) for i, r in enumerate(capture)}
    degree = {}
    for edge in edges:
        for node in edge:
            degree[node] = degree.get(node, 0) + 1
    want = {(n, degree[n], min(g), len(g)) for g in components(edges) for n in g}
    assert {tuple(r) for r in graph_jobs.surrogate_graph_components(spark, sf0001).select("node", "degree", "component", "size").collect()} == want
    report = {r["rank"] if r["kind"] == "top_host" else 0: r for r in graph_jobs.graph_analysis_report(spark, sf0001).collect()}
    assert (report[0].nodes, report[0].components) == (len(degree), len(components(edges)))
    top = sorted((n for n in degree if n.startswith("host:")), key=lambda n: (-degree[n], n))[:10]
    assert [report[i + 1].host for i in range(10)] == top


def test_session_report_counts_all_surrogate_hosts(spark, sf0001, capture):
    rows = session_jobs.session_tracking_report(spark, sf0001).collect()
    summary = next(r for r in rows if r.kind == "summary")
    assert summary.total == summary.normal + summary.suspicious + summary.blocked == min(len(capture), session_jobs.SURROGATE_MODULUS)
    assert len([r for r in rows if r.kind == "blocked"]) == min(5, summary.blocked)


def test_training_lowers_the_loss(spark, sf0001):
    losses = [r.loss for r in mlp_jobs.mlp_fit(spark, sf0001).orderBy("epoch").collect()]
    assert len(losses) == 5 and losses[-1] < losses[0]
    layers = mlp_jobs.mlp_train_epoch(spark, sf0001).orderBy("layer").collect()
    assert [(r.n_in, r.n_out) for r in layers] == [(len(VECTOR_COLUMNS), 12), (12, 1)] and layers[0].rows > 0


def test_detectors_agree_with_their_own_reports(spark, sf0001):
    cells = mlp_jobs.detector_agreement(spark, sf0001).collect()
    assert len(cells) == 8
    rules, network = rule_jobs.rule_detection_report(spark, sf0001).head(), mlp_jobs.confusion_matrix(spark, sf0001).head()
    for name, report in (("rules", rules), ("network", network)):
        assert (sum(c.attacks for c in cells if c[name]), sum(c.normals for c in cells if c[name])) == (report.tp, report.fp)
        assert sum(c.attacks + c.normals for c in cells) == report.tp + report.fp + report.tn + report.fn
    compared = {r.model: r for r in mlp_jobs.compare_detectors(spark, sf0001, timed=True).collect()}
    assert compared["rules"].tp == rules.tp and all(r.score_ms > 0 for r in compared.values())
    assert compared["bayes"].tp == sum(c.attacks for c in cells if c.bayes) and compared["bayes"].fp == sum(c.normals for c in cells if c.bayes)
    assert bayes_jobs.bayes_predict(spark, sf0001).where("predicted = 'attack'").count() >= compared["bayes"].tp + compared["bayes"].fp
