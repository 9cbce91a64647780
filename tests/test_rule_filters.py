"""Rule filters reach the Parquet scan and take their thresholds as arguments."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowsentry.operators.estimators import CategoricalNaiveBayes
from flowsentry.plans import rule_jobs
from flowsentry.sources.tables import read_capture


def test_conditions_are_pushed_to_the_scan(spark, sf0001, capsys):
    for job, column in ((rule_jobs.detect_brute_force, "num_failed_logins"), (rule_jobs.detect_syn_flood, "serror_rate")):
        job(spark, sf0001).explain("formatted")
        pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
        assert f"GreaterThan({column}" in pushed or f"GreaterThanOrEqual({column}" in pushed


def test_sets_of_rules_are_pushed_to_the_scan(spark, sf0001, capsys):
    for job in (rule_jobs.detect_root_compromise, rule_jobs.rule_or, rule_jobs.flag_suspicious):
        job(spark, sf0001).explain("formatted")
        assert "root_shell" in next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)


def test_thresholds_can_be_given(spark, sf0001):
    few, many = (rule_jobs.detect_syn_flood(spark, sf0001, count_over=n).count() for n in (400, 10))
    assert few < many


def test_a_fitted_model_keeps_its_label_column(spark, sf0001):
    rows = read_capture(spark, sf0001).withColumn("truth", F.when(F.col("label") == "normal", "normal").otherwise("attack"))
    model = CategoricalNaiveBayes(labelCol="truth").fit(rows)
    assert model.update(rows).counts.agg(F.sum("n")).head()[0] == 2 * model.counts.agg(F.sum("n")).head()[0]
