"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from compare import rows_of_duckdb, rows_of_spark, same_rows
from flowsentry.plans import bayes_jobs, graph_jobs, mlp_jobs, profile_jobs, rule_jobs, session_jobs, traffic_jobs
from flowsentry.plans.reference_sql import available, reference_sql

MODULES = [rule_jobs, profile_jobs, session_jobs, graph_jobs, bayes_jobs, mlp_jobs, traffic_jobs]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", None) == m.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, scale):
    import os
    data_dir = os.path.join(data_root, scale)
    df = job(name)(spark, data_dir)
    cols = df.columns
    ok, why = same_rows(rows_of_spark(df, cols), rows_of_duckdb(reference_sql(name), data_dir, cols))
    assert ok, why
