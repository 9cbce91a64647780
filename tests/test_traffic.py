"""Two-second traffic features against a brute-force count, across bucket edges."""

from __future__ import annotations

import datetime as dt

import pytest

from flowsentry.operators.traffic import traffic_features

BASE = dt.datetime(2026, 3, 1, 0, 0, 0)


def _rows():
    # (conn_id, seconds after BASE, dst_ip, service, flag); times straddle the
    # 3-second buckets used below, with ties and a missing host.
    spec = [
        (1, 0.0, "a", "http", "SF"), (2, 1.5, "a", "http", "S0"), (3, 2.0, "a", "ftp", "REJ"),
        (4, 2.9, "a", "http", "SF"), (5, 3.0, "a", "http", "S0"), (6, 3.0, "b", "http", "SF"),
        (7, 4.99, "a", "ftp", "S1"), (8, 5.0, None, "http", "SF"), (9, 5.0, "a", "http", "REJ"),
        (10, 7.2, "a", "http", "SF"), (11, 9.0, "b", "ftp", "SF"), (12, 60.0, "a", "http", "S3"),
    ]
    return [(i, BASE + dt.timedelta(seconds=s), h, svc, f) for i, s, h, svc, f in spec]


def _expected(rows):
    out = {}
    for i, t, h, svc, f in rows:
        near = [r for r in rows if t - dt.timedelta(seconds=2) <= r[1] <= t]
        host = [r for r in near if h is not None and r[2] == h]
        srv = [r for r in near if r[3] == svc]
        same = [r for r in host if r[3] == svc]
        syn = lambda rs: sum(r[4] in ("S0", "S1", "S2", "S3") for r in rs)
        rej = lambda rs: sum(r[4] == "REJ" for r in rs)
        out[i] = (
            len(host) if h is not None else None, len(srv),
            syn(host) / len(host) if h is not None else None, syn(srv) / len(srv),
            rej(host) / len(host) if h is not None else None, rej(srv) / len(srv),
            len(same) / len(host) if h is not None else None,
            1 - len(same) / len(host) if h is not None else None,
            1 - len(same) / len(srv) if h is not None else None,
        )
    return out


@pytest.mark.parametrize("bucket_seconds", [2, 3, 60])
def test_matches_brute_force_for_any_bucket(spark, bucket_seconds):
    rows = _rows()
    df = spark.createDataFrame(rows, "conn_id long, ts timestamp_ntz, dst_ip string, service string, flag string")
    got = traffic_features(df, bucket_seconds=bucket_seconds).collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    cols = ["count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
            "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate"]
    for r in got:
        values = tuple(r[c] for c in cols)
        for g, w in zip(values, want[r["conn_id"]]):
            assert (g is None and w is None) or abs(g - w) < 1e-12, (r["conn_id"], values, want[r["conn_id"]])


def test_bucket_shorter_than_window_is_refused(spark):
    df = spark.createDataFrame(_rows(), "conn_id long, ts timestamp_ntz, dst_ip string, service string, flag string")
    with pytest.raises(ValueError):
        traffic_features(df, bucket_seconds=1)


@pytest.mark.parametrize("bucket_rows", [2, 3, 5, 1 << 20])
def test_host_window_matches_brute_force(spark, bucket_rows):
    from flowsentry.operators.traffic import host_features
    hosts = ["a", "a", "b", None, "a", "b", "a", "a", "c", "a", "b", "a"]
    services = ["http", "ftp", "http", "http", "http", "ftp", "ftp", "http", "http", "http", "http", "ftp"]
    flags = ["S0", "SF", "REJ", "SF", "S1", "SF", "REJ", "SF", "S0", "SF", "SF", "S2"]
    rows = [(100 + i, i, hosts[i], services[i], flags[i]) for i in range(len(hosts))]
    df = spark.createDataFrame(rows, "conn_id long, arrival long, dst_ip string, service string, flag string")
    got = {r.conn_id: r for r in host_features(df, "arrival", window_rows=3, bucket_rows=bucket_rows).collect()}
    assert len(got) == len(rows)
    for cid, pos, h, svc, _ in rows:
        r = got[cid]
        if h is None:
            assert r.dst_host_count is None and r.dst_host_srv_serror_rate is None
            continue
        frame = [x for x in rows if pos - 2 <= x[1] <= pos and x[2] == h]
        same = [x for x in frame if x[3] == svc]
        assert r.dst_host_count == len(frame) and r.dst_host_srv_count == len(same)
        assert r.dst_host_same_srv_rate == pytest.approx(len(same) / len(frame))
        assert r.dst_host_serror_rate == pytest.approx(sum(x[4] in ("S0", "S1", "S2", "S3") for x in frame) / len(frame))
        assert r.dst_host_srv_rerror_rate == pytest.approx(sum(x[4] == "REJ" for x in same) / len(same))


def test_feature_drift_skips_unknown_values(spark):
    from flowsentry.operators.traffic import feature_drift
    rows = [(1.0, 1.0, 3, 3), (0.5, 0.25, 4, 2), (float("nan"), 0.5, None, 1), (0.2, None, 5, 5)]
    df = spark.createDataFrame(rows, "recorded_rate double, rate double, recorded_n int, n int")
    got = {r.feature: r for r in feature_drift(df, "recorded_", ["rate", "n"]).collect()}
    rate, n = got["rate"], got["n"]
    assert rate.rows == 2 and rate.recorded_mean == pytest.approx(0.75) and rate.recomputed_mean == pytest.approx(0.625)
    assert rate.mean_abs_diff == pytest.approx(0.125) and rate.max_abs_diff == pytest.approx(0.25)
    assert n.rows == 3 and n.mean_abs_diff == pytest.approx(2 / 3) and n.max_abs_diff == pytest.approx(2.0)
