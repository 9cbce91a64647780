"""The two learners as ``pyspark.ml`` estimators, so they fit in a Pipeline.

``CategoricalNaiveBayes`` fits the count model of ``flowsentry.operators.bayes``
and its model adds the predicted class. ``FeedForwardNetwork`` trains the
network of ``flowsentry.operators.mlp`` by sharded SGD and its model adds the
attack probability and a 0/1 prediction. Both work on DataFrames only; the
fitted state is a count table or a few hundred weights.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.features import CATEGORICAL_FEATURES
from flowsentry.operators import bayes as B
from flowsentry.operators import mlp as M
from flowsentry.session import Scratch


class _NaiveBayesParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "class column; rows with a null class are left out",
                     typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output class column",
                          typeConverter=TypeConverters.toString)
    featureCols = Param(Params._dummy(), "featureCols", "categorical evidence columns",
                        typeConverter=TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(labelCol="cls", predictionCol="predicted", featureCols=list(CATEGORICAL_FEATURES))


class CategoricalNaiveBayes(Estimator, _NaiveBayesParams):
    """Laplace-smoothed categorical Naive Bayes over count tables."""

    def __init__(self, *, labelCol: str = "cls", predictionCol: str = "predicted",
                 featureCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol,
                  featureCols=list(featureCols or CATEGORICAL_FEATURES))

    def _fit(self, dataset: DataFrame) -> CategoricalNaiveBayesModel:
        counts = B.fit_counts(dataset, F.col(self.getOrDefault(self.labelCol)), self.getOrDefault(self.featureCols))
        model = CategoricalNaiveBayesModel(Scratch(dataset.sparkSession, "bayes-model").materialize(counts), self.getOrDefault(self.featureCols))
        model._set(predictionCol=self.getOrDefault(self.predictionCol), labelCol=self.getOrDefault(self.labelCol))
        return model


class CategoricalNaiveBayesModel(Model, _NaiveBayesParams):
    """A fitted count table; ``counts`` has columns cls, feature, value, n."""

    def __init__(self, counts: DataFrame, featureCols: list[str] | None = None) -> None:
        super().__init__()
        self.counts = counts
        self._set(featureCols=list(featureCols or CATEGORICAL_FEATURES))
        self._scorer = B.NaiveBayesModel(counts, self.getOrDefault(self.featureCols))

    def update(self, more: DataFrame) -> CategoricalNaiveBayesModel:
        """This model with the counts of a further training table added."""
        more_counts = B.fit_counts(more, F.col(self.getOrDefault(self.labelCol)), self.getOrDefault(self.featureCols))
        model = CategoricalNaiveBayesModel(Scratch(more.sparkSession, "bayes-model").materialize(B.update(self.counts, more_counts)), self.getOrDefault(self.featureCols))
        model._set(predictionCol=self.getOrDefault(self.predictionCol), labelCol=self.getOrDefault(self.labelCol))
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._scorer.predict(dataset, self.getOrDefault(self.predictionCol))


class _NetworkParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> input column",
                        typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 target column", typeConverter=TypeConverters.toString)
    orderCol = Param(Params._dummy(), "orderCol", "unique integer key that seeds shards and row order",
                     typeConverter=TypeConverters.toString)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "output probability column",
                           typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output 0/1 column", typeConverter=TypeConverters.toString)
    layers = Param(Params._dummy(), "layers", "layer widths, inputs first", typeConverter=TypeConverters.toListInt)
    activations = Param(Params._dummy(), "activations", "relu or sigmoid per dense layer",
                        typeConverter=TypeConverters.toListString)
    epochs = Param(Params._dummy(), "epochs", "passes over the data", typeConverter=TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "learning rate", typeConverter=TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of weights, shards and order", typeConverter=TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "parts trained side by side and averaged each epoch",
                   typeConverter=TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="target", orderCol="conn_id", probabilityCol="probability",
                         predictionCol="prediction", layers=[22, 12, 1], activations=["relu", "sigmoid"], epochs=5,
                         stepSize=0.02, seed=42, shards=M.SHARDS)


class FeedForwardNetwork(Estimator, _NetworkParams):
    """Dense ReLU / sigmoid network trained by sharded per-row SGD."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FeedForwardNetworkModel:
        get = self.getOrDefault
        rows = dataset.filter(F.col(get(self.labelCol)).isNotNull())
        net, losses = M.fit(rows, get(self.layers), get(self.activations), lr=get(self.stepSize),
                            epochs=get(self.epochs), seed=get(self.seed), shards=get(self.shards),
                            features=get(self.featuresCol), target=get(self.labelCol), order_key=get(self.orderCol))
        model = FeedForwardNetworkModel(net, losses)
        model._set(featuresCol=get(self.featuresCol), probabilityCol=get(self.probabilityCol),
                   predictionCol=get(self.predictionCol))
        return model


class FeedForwardNetworkModel(Model, _NetworkParams):
    """A trained network; ``losses`` holds (epoch, mean loss) of its training."""

    def __init__(self, network: M.Network, losses: list[tuple[int, float]] | None = None) -> None:
        super().__init__()
        self.network = network
        self.losses = list(losses or [])

    def loss_table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.losses, "epoch int, loss double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get = self.getOrDefault
        scored = M.score(dataset, self.network, get(self.featuresCol), get(self.probabilityCol))
        return scored.withColumn(get(self.predictionCol), M.is_attack(get(self.probabilityCol)).cast("double"))
