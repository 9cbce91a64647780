"""Detector evaluation: confusion counts and the usual metrics, attack positive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ["tp", "fp", "tn", "fn"]
METRIC_COLUMNS = ["precision", "recall", "f1", "accuracy", "specificity"]


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(predicted: Column, actual: Column) -> list[Column]:
    """Aggregate expressions for tp, fp, tn, fn over rows with a known truth.

    ``predicted`` null counts as not attack; rows with a null ``actual`` are
    not counted.
    """
    pred = F.coalesce(predicted, F.lit(False))
    return [
        F.count_if(pred & actual).alias("tp"),
        F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & ~actual).alias("tn"),
        F.count_if(~pred & actual).alias("fn"),
    ]


def confusion_matrix(df: DataFrame, predicted: str | Column, actual: str | Column,
                     group_by: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn (optionally per group) in one aggregate.

    The prediction and the truth are projected once before aggregating, so
    each count reads two boolean columns instead of re-evaluating them.
    """
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    a = F.col(actual) if isinstance(actual, str) else actual
    keys = list(group_by or [])
    narrowed = df.select(*keys, p.alias("_pred"), a.alias("_actual"))
    aggs = confusion_aggs(F.col("_pred"), F.col("_actual"))
    if keys:
        return narrowed.groupBy(*keys).agg(*aggs)
    return narrowed.agg(*aggs)


def metric_columns(tp: Column | None = None, fp: Column | None = None,
                   tn: Column | None = None, fn: Column | None = None) -> list[Column]:
    """Precision, recall, F1, accuracy and specificity; 0.0 on zero denominators.

    The counts default to the columns tp, fp, tn and fn.
    """
    tp = F.col("tp") if tp is None else tp
    fp = F.col("fp") if fp is None else fp
    tn = F.col("tn") if tn is None else tn
    fn = F.col("fn") if fn is None else fn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _ratio(tn, tn + fp).alias("specificity"),
    ]


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add the five metrics to a table of confusion counts."""
    return confusion.select("*", *metric_columns())


def classification_metrics(df: DataFrame, predicted: str | Column, actual: str | Column) -> DataFrame:
    """One row: tp, fp, tn, fn and the five metrics."""
    return with_metrics(confusion_matrix(df, predicted, actual))
