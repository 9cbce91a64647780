"""flowsentry: intrusion analytics over network connection records, on Spark.

The package turns connection captures into DataFrames and analyses them with
detection rules, per-host session state machines, the host-service graph, a
categorical Naive Bayes model and a small neural network, then compares the
detectors on common metrics.

Layout:

- ``sources``    readers for parquet captures and raw headerless text lines
- ``functions``  column expressions: labels, attack families, features, keys
- ``operators``  DataFrame -> DataFrame building blocks (rules, profile,
                 sessions, graph, Naive Bayes, network, evaluation, window
                 traffic features) and pyspark.ml estimators for the learners
- ``plans``      jobs that read capture tables from a folder and return results
- ``streaming``  Structured Streaming versions of ingest, alerts, sessions and
                 running aggregates
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value inside Python tasks, so
    executors run pandas UDFs and stateful functions without the package
    being installed on them."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
