"""The pyspark.ml wrappers give the same results as the operators they wrap."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from flowsentry.functions.labels import attack_class
from flowsentry.operators import bayes as B
from flowsentry.operators import mlp as M
from flowsentry.operators.estimators import CategoricalNaiveBayes, FeedForwardNetwork

NB_ROWS = [
    (1, "tcp", "http", "SF", 1.0, "normal"), (2, "tcp", "http", "SF", 0.9, "normal"),
    (3, "tcp", "private", "S0", 0.05, "neptune"), (4, "udp", "private", "SF", 0.4, "satan"),
    (5, "icmp", "ecr_i", "SF", 1.0, "smurf"), (6, "tcp", "ftp", "RSTO", 0.5, None),
]
NB_SCHEMA = "id int, protocol_type string, service string, flag string, same_srv_rate double, label string"


def test_naive_bayes_estimator_in_a_pipeline(spark):
    train = spark.createDataFrame(NB_ROWS, NB_SCHEMA).withColumn("cls", attack_class("label"))
    test = spark.createDataFrame([(7, "tcp", "http", "SF", 1.0, None), (8, "udp", "dns", "REJ", 0.2, None)], NB_SCHEMA)
    fitted = Pipeline(stages=[CategoricalNaiveBayes()]).fit(train)
    got = {r.id: r.predicted for r in fitted.transform(test).collect()}
    direct = B.NaiveBayesModel(B.fit_counts(train, F.col("cls")))
    want = {r.id: r.predicted for r in direct.predict(test).collect()}
    assert got == want and set(got) == {7, 8}


def test_naive_bayes_update_equals_fit_on_both(spark):
    df = spark.createDataFrame(NB_ROWS, NB_SCHEMA).withColumn("cls", attack_class("label"))
    first, second = df.filter("id <= 3"), df.filter("id > 3")
    updated = CategoricalNaiveBayes().fit(first).update(second)
    both = CategoricalNaiveBayes().fit(df)
    as_set = lambda m: {tuple(r) for r in m.counts.select("cls", "feature", "value", "n").collect()}
    assert as_set(updated) == as_set(both)


def test_network_estimator_matches_fit(spark):
    rng = np.random.default_rng(5)
    xs = rng.uniform(0, 1, size=(300, 4))
    ys = (xs[:, 0] > xs[:, 1]).astype(float)
    df = spark.createDataFrame([(i, x.tolist(), float(y)) for i, (x, y) in enumerate(zip(xs, ys))],
                               "conn_id long, features array<double>, target double")
    est = FeedForwardNetwork(layers=[4, 3, 1], epochs=3, stepSize=0.1, seed=7, shards=3)
    model = est.fit(df)
    net, losses = M.fit(df, [4, 3, 1], ["relu", "sigmoid"], lr=0.1, epochs=3, seed=7, shards=3)
    assert np.allclose(model.network.flat(), net.flat())
    assert model.losses == losses
    out = model.transform(df).select("conn_id", "probability", "prediction").collect()
    assert len(out) == 300 and all(r.prediction in (0.0, 1.0) for r in out)
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in out)
