"""Neural-network jobs: scoring with given layers, training, holdout and the
three-detector comparison."""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.features import feature_vector
from flowsentry.functions.labels import attack_class, attack_family, attack_target, is_attack
from flowsentry.operators import bayes as B
from flowsentry.operators import mlp as M
from flowsentry.operators import evaluation as C
from flowsentry.operators import profile as P
from flowsentry.operators.keys import join_small
from flowsentry.operators.evaluation import confusion_aggs, metric_columns
from flowsentry.operators.rules import RuleSet
from flowsentry.operators.separation import alarm_outcomes
from flowsentry.operators.separation import alarm_thresholds as budget_thresholds
from flowsentry.operators.split import train_test_split as split_rows
from flowsentry.plans.bayes_jobs import save_counts
from flowsentry.session import job_folder
from flowsentry.sources.tables import BAYES_COUNTS, NETWORK_LAYERS, TEST_CAPTURE, TRAIN_CAPTURE, read_capture, read_table


def no_nan(features: str = "features") -> Column:
    """True when no value of the feature array is NaN."""
    # Spark compiles this, unlike a function of each value. The search gives null if there is a null but no NaN.
    return ~F.coalesce(F.array_contains(F.col(features), F.lit(float("nan"))), F.lit(False))


def with_features(df: DataFrame) -> DataFrame:
    """Rows with the 22-value feature vector and the 0/1 target."""
    return df.withColumns({"features": feature_vector(), "target": attack_target("label")})


def training_rows(df: DataFrame) -> DataFrame:
    """Labelled rows whose features hold no NaN."""
    return with_features(df).filter(F.col("label").isNotNull() & no_nan())


def _given_network(spark: SparkSession, data_dir: str) -> M.Network:
    return M.Network.from_table(read_table(spark, data_dir, NETWORK_LAYERS))


def _scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    test = with_features(read_capture(spark, data_dir, TEST_CAPTURE))
    return M.score(test, _given_network(spark, data_dir))


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack probability of every test connection from the given layers."""
    return _scored_test(spark, data_dir).select("conn_id", "probability")


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack when the given network's probability is above 0.5."""
    return _scored_test(spark, data_dir).select("conn_id", M.is_attack("probability").alias("is_attack"))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped cross-entropy of the given network on labelled test rows."""
    return M.log_loss(_scored_test(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the given network on the labelled test rows."""
    return C.confusion_matrix(_scored_test(spark, data_dir), M.is_attack("probability"), is_attack("label"))


def _write_layers(spark: SparkSession, net: M.Network, job: str) -> str:
    path = os.path.join(job_folder(spark, job), "layers")
    net.to_table(spark).write.mode("error").parquet(path)
    return path


def mlp_train_epoch(spark: SparkSession, data_dir: str, lr: float = 0.02, seed: int = 42) -> DataFrame:
    """One shuffled SGD pass over the training capture from the given layers;
    writes and returns the updated layers with the pass's rows and mean loss."""
    rows = training_rows(read_capture(spark, data_dir))
    net, loss, used = M.train_epoch(rows, _given_network(spark, data_dir), lr, seed, 1)
    path = _write_layers(spark, net, "mlp_epoch")
    return spark.read.parquet(path).withColumns({"rows": F.lit(used).cast("long"), "loss": F.lit(loss)})


def _fit(spark: SparkSession, train: DataFrame, job: str) -> tuple[M.Network, DataFrame]:
    net, losses = M.fit(training_rows(train))
    _write_layers(spark, net, job)
    return net, spark.createDataFrame(losses, "epoch int, loss double")


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 22-12-1 network on the training capture; writes the layers
    and returns the mean loss of each epoch."""
    return _fit(spark, read_capture(spark, data_dir), "mlp_fit")[1]


def mlp_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 holdout: per-epoch training loss, then loss and metrics on the 20."""
    # The split is a pure function of the ids; training persists only its
    # feature rows, and the test side recomputes its part.
    rows = split_rows(read_capture(spark, data_dir).filter(F.col("label").isNotNull()))
    net, losses = _fit(spark, rows.filter(F.col("part") == "train"), "mlp_holdout")
    scored = M.score(with_features(rows.filter(F.col("part") == "test")), net)
    ok = ~F.isnan(F.col("probability"))
    test = scored.agg(
        F.coalesce(F.avg(F.when(ok, M.clipped_loss(F.col("probability"), F.col("target")))), F.lit(0.0)).alias("loss"),
        *confusion_aggs(M.is_attack("probability"), is_attack("label")))
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    epochs = losses.select(F.lit("epoch").alias("kind"), "epoch", "loss",
                           *[null_long.alias(c) for c in ["tp", "fp", "tn", "fn"]],
                           *[null_double.alias(c) for c in ["precision", "recall", "f1", "accuracy", "specificity"]])
    final = test.select(F.lit("test").alias("kind"), F.lit(None).cast("int").alias("epoch"), "loss",
                        "tp", "fp", "tn", "fn", *metric_columns())
    return epochs.unionByName(final)


DETECTORS = ["rules", "bayes", "network"]


def _verdicts(scored: DataFrame, *keep: Column) -> DataFrame:
    """Whether the default rules, the Bayes prediction and the network's probability call each row an attack."""
    return scored.select(*keep, RuleSet().any_match().alias("rules"), F.coalesce(F.col("predicted") == F.lit("attack"), F.lit(False)).alias("bayes"),
                         M.is_attack("probability").alias("network"))


def _score_ms(scored: DataFrame) -> int:
    """Milliseconds that it takes to read, score and drop all rows."""
    start = time.perf_counter()
    scored.write.format("noop").mode("overwrite").save()
    return round(1000 * (time.perf_counter() - start))


def compare_detectors(spark: SparkSession, data_dir: str, timed: bool = False, shards: int = M.SHARDS) -> DataFrame:
    """Fit Bayes and the network on the training capture, then score rules,
    Bayes and the network on the test capture in one pass.

    ``timed`` also scores the test capture once per detector to fill
    ``score_ms``. ``shards`` is how many parts of the training rows are trained
    side by side and averaged: more use more of a cluster, and each then learns
    from fewer rows.
    """
    train = read_capture(spark, data_dir).filter(F.col("label").isNotNull())
    bayes = B.NaiveBayesModel(save_counts(B.fit_counts(train, attack_class("label"))))
    net, _ = M.fit(training_rows(train), shards=shards)
    test = read_capture(spark, data_dir, TEST_CAPTURE).filter(F.col("label").isNotNull())
    scored = M.score(bayes.predict(with_features(test)), net)
    long = _verdicts(scored, is_attack("label").alias("actual")).unpivot(["actual"], DETECTORS, "model", "pred")
    counts = C.confusion_matrix(long, F.col("pred"), F.col("actual"), ["model"])
    # a detector without a scored row still has its line
    models = spark.createDataFrame([("rules",), ("bayes",), ("network",)], "model string")
    counts = models.join(counts, "model", "left").fillna(0, ["tp", "fp", "tn", "fn"])
    spent = F.lit(None)
    if timed:
        by_model = {"rules": test.select(RuleSet().any_match()), "bayes": bayes.predict(test).select("predicted"),
                    "network": M.score(with_features(test), net).select("probability")}
        for name, one in by_model.items():
            spent = F.when(F.col("model") == name, _score_ms(one)).otherwise(spent)
    return counts.select("model", "tp", "fp", "tn", "fn", *metric_columns(), spent.cast("long").alias("score_ms"))


def _recall_by(spark: SparkSession, data_dir: str, attacks: DataFrame, group: Column, name: str) -> DataFrame:
    """Per detector and value of ``group`` over attack rows: attacks, attacks
    caught and recall, for the default rules, the stored Naive Bayes count
    model and the given network, all scored in one pass."""
    bayes = B.NaiveBayesModel(read_table(spark, data_dir, BAYES_COUNTS))
    scored = M.score(bayes.predict(with_features(attacks)), _given_network(spark, data_dir))
    verdicts = _verdicts(scored, group.alias(name))
    long = verdicts.unpivot([name], DETECTORS, "detector", "caught")
    return (long.groupBy("detector", name)
            .agg(F.count(F.lit(1)).alias("attacks"), F.count_if(F.col("caught")).alias("detected"))
            .withColumn("recall", F.col("detected") / F.col("attacks")))


def family_recall_by_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector and attack family of the test capture: attacks, attacks
    caught and recall, for the default rules, the stored Naive Bayes count
    model and the given network, all scored in one pass over the test rows."""
    attacks = read_capture(spark, data_dir, TEST_CAPTURE).filter(is_attack("label"))
    return _recall_by(spark, data_dir, attacks, attack_family("label"), "family")


def unseen_attack_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, the test capture's attacks split by whether the training
    capture shows their attack name ('seen') or never does ('unseen'): rows,
    attacks caught and recall, for the default rules, the stored Naive Bayes
    model and the given network. This is how well each generalises to attack
    kinds it never met."""
    seen = (read_capture(spark, data_dir, TRAIN_CAPTURE).select(P.attack_name("label").alias("_name"))
            .filter(F.col("_name").isNotNull()).distinct().withColumn("_seen", F.lit(True)))
    attacks = (read_capture(spark, data_dir, TEST_CAPTURE).filter(is_attack("label"))
               .withColumn("_name", P.attack_name("label")))
    attacks = join_small(attacks, seen, ["_name"], "left")
    names = F.when(F.coalesce(F.col("_seen"), F.lit(False)), F.lit("seen")).otherwise(F.lit("unseen"))
    return _recall_by(spark, data_dir, attacks, names, "names")


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks and normal rows of the test capture for each combination of verdicts by the rules, Naive Bayes (trained on
    the training capture) and the given network."""
    bayes = B.NaiveBayesModel(save_counts(B.fit_counts(read_capture(spark, data_dir), attack_class("label"))))
    test = read_capture(spark, data_dir, TEST_CAPTURE).filter(F.col("label").isNotNull())
    verdicts = _verdicts(M.score(bayes.predict(with_features(test)), _given_network(spark, data_dir)), is_attack("label").alias("actual"))
    counts = verdicts.groupBy(*DETECTORS).agg(F.count_if("actual").alias("attacks"), F.count_if(~F.col("actual")).alias("normals"))
    every = spark.range(8).select(*[(F.col("id").bitwiseAND(1 << i) > 0).alias(d) for i, d in enumerate(DETECTORS)])
    return every.join(counts, DETECTORS, "left").fillna(0, ["attacks", "normals"])


def alarm_thresholds(spark: SparkSession, data_dir: str, budgets: Sequence[int] = (1, 10, 50)) -> DataFrame:
    """Thresholds of the given network's probability and of the Naive Bayes score ('attack' minus 'normal') that raise at
    most `budgets` alarms per 1,000 normal rows of the training capture, and what they catch on the test capture."""
    train, test = (read_capture(spark, data_dir, name).filter(F.col("label").isNotNull()) for name in (TRAIN_CAPTURE, TEST_CAPTURE))
    bayes, net = B.NaiveBayesModel(save_counts(B.fit_counts(train, attack_class("label")))), _given_network(spark, data_dir)

    def scores(df: DataFrame) -> DataFrame:
        scored = bayes.score_columns(M.score(with_features(df), net))
        of = {c: F.col(f"_score{i}") for i, c in enumerate(bayes.classes)}
        odds = of["attack"] - of["normal"] if len(of) == 2 else F.lit(None).cast("double")
        both = {"network": F.col("probability"), "bayes": odds}
        rounded = F.array(*[F.struct(F.lit(d).alias("detector"), F.round(c, 9).alias("score")) for d, c in both.items()])
        return scored.select(is_attack("label").alias("actual"), F.inline(rounded))

    return alarm_outcomes(scores(test), budget_thresholds(scores(train), ["network", "bayes"], budgets))
