"""Properties over random rows with nulls and NaN: rule algebra, confusion
counts and independence from partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsentry.operators import rules as R
from flowsentry.operators import sessions as S
from flowsentry.operators.evaluation import confusion_matrix

ROW_SCHEMA = ("conn_id long, flag string, count int, serror_rate double, num_failed_logins int, "
              "label_attack boolean, src_ip string")

rates = st.one_of(st.none(), st.just(math.nan), st.floats(min_value=0.0, max_value=1.0))
counts = st.one_of(st.none(), st.integers(min_value=0, max_value=120))
rows = st.lists(st.tuples(st.sampled_from([None, "S0", "SF", "REJ"]), counts, rates,
                          st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
                          st.one_of(st.none(), st.booleans()), st.sampled_from([None, "a", "b", "c"])),
                min_size=1, max_size=60)


def _rules():
    return R.RuleSet([R.syn_flood(), R.brute_force()])


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(data)], ROW_SCHEMA)


@SETTINGS
@given(data=rows)
def test_de_morgan_holds_with_nulls(spark, data):
    a, b = R.syn_flood(), R.brute_force()
    checks = [
        (a.and_(b).negate().matches() == a.negate().or_(b.negate()).matches()),
        (a.or_(b).negate().matches() == a.negate().and_(b.negate()).matches()),
        (a.negate().negate().matches() == a.matches()),
        (a.matches() | a.negate().matches()),
        (a.matches().isNotNull() & a.negate().matches().isNotNull()),
    ]
    out = _frame(spark, data).select(*[c.alias(f"c{i}") for i, c in enumerate(checks)]).collect()
    assert all(all(r) for r in out)
    assert a.and_(b).id == "R01_SYN_FLOOD_AND_R03_BRUTE_FORCE_LOGIN" and a.and_(b).severity == "HIGH"
    assert a.negate().id == "NOT_R01_SYN_FLOOD" and a.negate().severity == a.severity


@SETTINGS
@given(data=rows)
def test_confusion_cells_sum_to_labelled_rows(spark, data):
    df = _frame(spark, data)
    m = confusion_matrix(df, _rules().any_match(), F.col("label_attack")).collect()[0]
    assert m.tp + m.fp + m.tn + m.fn == sum(r[4] is not None for r in data)


@SETTINGS
@given(data=rows, parts=st.integers(min_value=1, max_value=9))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    df = _frame(spark, data)
    shuffled = df.repartition(parts, "flag")

    def report(d):
        return sorted((tuple(r) for r in d.groupBy("src_ip").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(_rules().any_match()).alias("alerts"),
            F.max(_rules().max_rank()).alias("rank")).collect()), key=repr)

    def trace(d):
        ranked = d.withColumn("rank", _rules().max_rank())
        out = S.session_trace(ranked, "src_ip", "conn_id", "rank", block_width=4).collect()
        return sorted((tuple(r) for r in out), key=repr)

    assert report(df) == report(shuffled)
    assert trace(df) == trace(shuffled)
