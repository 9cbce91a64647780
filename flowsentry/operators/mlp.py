"""A small feed-forward network: scoring, loss and distributed training.

Scoring runs as an Arrow-batched pandas UDF: each batch of feature vectors
is one matrix product per layer, with the weights shipped once per task in
the function closure. A pure-expression form (literal weights compiled into
the projection) is kept for small networks; it avoids Python workers but its
generated method grows with the weight count and stops being JIT-compiled,
so on the 22-12-1 network it measured about ten times slower.

Training is per-row stochastic gradient descent. The rows are hashed once
into a given number of shards, partitioned by shard and kept on disk; every
epoch each shard runs a seeded, freshly shuffled pass from the same starting
weights and the results are averaged weighted by rows (parameter mixing).
Spark sorts each partition and hands it over in batches (``mapInArrow``), so
a shard of any size needs little memory, and epochs move no rows. One shard
is plain sequential SGD. Only the parameters and per-epoch losses reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Probabilities are clipped to [EPS, 1 - EPS] before taking logs.
EPS = 1e-12
# Shards trained side by side. The result depends on this number, so it never follows the row count.
SHARDS = 8
# Rows between two updates of the hidden weights' matrix in ``train_rows``; the result doesn't depend on it.
BLOCK = 32

LAYERS_SCHEMA = ("layer int, activation string, n_in int, n_out int, "
                 "weights array<array<double>>, bias array<double>")


@dataclass
class Layer:
    activation: str
    weights: np.ndarray
    bias: np.ndarray

    @property
    def n_in(self) -> int:
        return int(self.weights.shape[1])

    @property
    def n_out(self) -> int:
        return int(self.weights.shape[0])


class Network:
    """A stack of dense layers with relu or sigmoid activations."""

    def __init__(self, layers: Sequence[Layer]) -> None:
        self.layers = list(layers)
        for i, layer in enumerate(self.layers):
            if layer.activation not in ("relu", "sigmoid"):
                raise ValueError(f"layer {i}: unsupported activation {layer.activation!r}")
            if i and layer.n_in != self.layers[i - 1].n_out:
                raise ValueError(f"layer {i}: expects {layer.n_in} inputs, previous layer gives "
                                 f"{self.layers[i - 1].n_out}")

    @property
    def n_params(self) -> int:
        return sum(layer.weights.size + layer.bias.size for layer in self.layers)

    @classmethod
    def initial(cls, sizes: Sequence[int], activations: Sequence[str], seed: int = 42) -> Network:
        """Seeded start: weights uniform in +-sqrt(2 / fan_in) for relu and
        +-sqrt(1 / fan_in) for sigmoid; biases zero."""
        rng = np.random.default_rng(seed)
        layers = []
        for n_in, n_out, act in zip(sizes[:-1], sizes[1:], activations):
            bound = math.sqrt((2.0 if act == "relu" else 1.0) / n_in)
            layers.append(Layer(act, rng.uniform(-bound, bound, size=(n_out, n_in)), np.zeros(n_out)))
        return cls(layers)

    @classmethod
    def from_table(cls, layers: DataFrame) -> Network:
        """Read a network from rows (layer, activation, weights, bias), applied in layer order."""
        rows = layers.orderBy("layer").collect()
        return cls([Layer(r["activation"], np.array(r["weights"], dtype=float).reshape(r["n_out"], r["n_in"]),
                          np.array(r["bias"], dtype=float)) for r in rows])

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, l.activation, l.n_in, l.n_out, l.weights.tolist(), l.bias.tolist())
                for i, l in enumerate(self.layers)]
        return spark.createDataFrame(rows, LAYERS_SCHEMA)

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([l.weights.ravel(), l.bias]) for l in self.layers])

    def with_flat(self, params: np.ndarray) -> Network:
        layers, at = [], 0
        for l in self.layers:
            w = params[at:at + l.weights.size].reshape(l.weights.shape)
            at += l.weights.size
            b = params[at:at + l.bias.size]
            at += l.bias.size
            layers.append(Layer(l.activation, w.copy(), b.copy()))
        return Network(layers)

    def copy(self) -> Network:
        return self.with_flat(self.flat())

    # Local math, used on executors and in tests.
    def forward(self, x: np.ndarray) -> list[np.ndarray]:
        acts = [x]
        for l in self.layers:
            z = l.weights @ acts[-1] + l.bias
            acts.append(np.maximum(z, 0.0) if l.activation == "relu" else 1.0 / (1.0 + np.exp(-z)))
        return acts

    def predict_batch(self, x: np.ndarray) -> np.ndarray:
        a = x.T
        for l in self.layers:
            z = l.weights @ a + l.bias[:, None]
            a = np.maximum(z, 0.0) if l.activation == "relu" else 1.0 / (1.0 + np.exp(-z))
        return a[0]

    def train_step(self, x: np.ndarray, y: float, lr: float) -> float:
        """One row of backpropagation; returns that row's loss before the update.

        The output delta is p - y (sigmoid output with cross-entropy). The
        gradient passed back uses each layer's weights before its update.
        """
        acts = self.forward(x)
        p = float(acts[-1][0])
        loss = row_loss(p, y)
        delta = acts[-1] - y
        for i in range(len(self.layers) - 1, -1, -1):
            layer = self.layers[i]
            back = layer.weights.T @ delta if i else None
            layer.weights -= lr * np.outer(delta, acts[i])
            layer.bias -= lr * delta
            if i:
                a = acts[i]
                deriv = (a > 0).astype(float) if self.layers[i - 1].activation == "relu" else a * (1.0 - a)
                delta = back * deriv
        return loss

    def train_rows(self, x: np.ndarray, y: np.ndarray, lr: float) -> float:
        """``train_step`` for every row in turn; returns the sum of their losses."""
        if [l.activation for l in self.layers] == ["relu", "sigmoid"] and self.layers[1].n_out == 1:
            return self._train_hidden(x, y, lr)
        return sum(self.train_step(row, float(t), lr) for row, t in zip(x, y, strict=True))

    def _train_hidden(self, x: np.ndarray, y: np.ndarray, lr: float) -> float:
        """``train_rows`` for one hidden layer, with fewer and smaller steps per row.

        Each row changes the hidden weights by (change of each unit) x (row).
        What the earlier rows of a block add to a row's hidden sums is thus
        their changes times their dot products with this row, which one matrix
        product gives for the whole block. The matrix is updated once a block.
        """
        hidden, out = self.layers
        units = hidden.n_out
        matrix = np.column_stack([hidden.weights, hidden.bias])
        x = np.column_stack([x, np.ones(len(x))])
        weights, bias = out.weights[0].copy(), float(out.bias[0])
        # per row of a block the changes of the output weights and of the hidden units, then the hidden sums before the block
        steps = np.zeros((2 * BLOCK, 2 * units))
        changes, before = steps[:BLOCK, units:], steps[BLOCK:, units:]
        by_row = [(step, step[:units]) for step in steps[:BLOCK]]
        mix, earlier = np.hstack([np.zeros((BLOCK, BLOCK)), np.eye(BLOCK)]), np.tri(BLOCK, k=-1)
        mixed, live, active, zero, move = np.zeros(2 * units), np.zeros(2 * units), np.zeros(units), np.zeros(()), np.zeros(())
        sums, outputs, back = mixed[units:], live[:units], live[units:]
        multiply, add, heaviside, exp = np.multiply, np.add, np.heaviside, math.exp
        total = 0.0
        for start in range(0, len(x), BLOCK):
            rows, targets = x[start:start + BLOCK], y[start:start + BLOCK]
            n = len(rows)
            before[:n] = rows @ matrix.T
            mix[:n, :n] = (rows @ rows.T) * earlier[:n, :n]
            found = []
            for share, target, (step, change) in zip(mix[:n], targets.tolist(), by_row):
                share.dot(steps, mixed)
                heaviside(sums, zero, active)
                multiply(sums, active, outputs)
                multiply(weights, active, back)
                z = float(weights.dot(outputs)) + bias
                p = 1.0 / (1.0 + exp(-z)) if z > -700.0 else 0.0
                found.append(p)
                delta = lr * (target - p)
                move[()] = delta
                multiply(live, move, step)
                add(weights, change, weights)
                bias += delta
            matrix += changes[:n].T @ rows
            q = np.clip(found, EPS, 1.0 - EPS)
            total -= float(np.sum(targets * np.log(q) + (1.0 - targets) * np.log(1.0 - q)))
        hidden.weights[:], hidden.bias[:] = matrix[:, :-1], matrix[:, -1]
        out.weights[0], out.bias[0] = weights, bias
        return total


def row_loss(p: float, y: float) -> float:
    q = min(max(p, EPS), 1.0 - EPS)
    return -(y * math.log(q) + (1.0 - y) * math.log(1.0 - q))


def _relu(c: Column) -> Column:
    return F.greatest(c, F.lit(0.0))


def _sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def score_expression(df: DataFrame, net: Network, features: str, name: str = "probability") -> DataFrame:
    """``df`` with the network output as Spark expressions over literal weights.

    Each layer is one projection to an array column, so no unit is computed
    twice. NaN inputs give NaN.
    """
    current = f"_{name}_a0"
    out = df.withColumn(current, F.col(features))
    temps = [current]
    for i, layer in enumerate(net.layers):
        units = []
        for j in range(layer.n_out):
            z = F.lit(float(layer.bias[j]))
            for k in range(layer.n_in):
                z = z + F.col(current).getItem(k) * F.lit(float(layer.weights[j, k]))
            units.append(_relu(z) if layer.activation == "relu" else _sigmoid(z))
        nxt = f"_{name}_a{i + 1}"
        out = out.withColumn(nxt, F.array(*units))
        temps.append(nxt)
        current = nxt
    return out.withColumn(name, F.col(current).getItem(0)).drop(*temps)


def score_pandas(df: DataFrame, net: Network, features: str, name: str = "probability") -> DataFrame:
    """``df`` with the network output from an Arrow-batched pandas UDF; the
    weights travel once per task inside the function closure.

    Arrow turns NaN results into nulls, so rows whose features hold a NaN or
    null get NaN on the JVM side instead.
    """
    params = net
    width = net.layers[0].n_in

    @F.pandas_udf(T.DoubleType())
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for feats in batches:
            x = np.array(feats.tolist(), dtype=float).reshape(len(feats), width)
            yield pd.Series(params.predict_batch(x))

    unusable = F.exists(F.col(features), lambda v: v.isNull() | F.isnan(v))
    return df.withColumn(name, F.when(unusable, F.lit(float("nan"))).otherwise(_score(F.col(features))))


def score(df: DataFrame, net: Network, features: str = "features", name: str = "probability",
          method: str = "pandas") -> DataFrame:
    """Attack probability per row; ``method`` is 'pandas' (default) or 'expression'."""
    if method == "expression":
        return score_expression(df, net, features, name)
    return score_pandas(df, net, features, name)


def is_attack(probability: str | Column = "probability", threshold: float = 0.5) -> Column:
    """Attack when the probability is strictly above the threshold; NaN is not."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.coalesce((p > F.lit(threshold)) & ~F.isnan(p), F.lit(False))


def clipped_loss(probability: Column, target: Column) -> Column:
    """Per-row binary cross-entropy with the probability clipped to [EPS, 1 - EPS]."""
    q = F.least(F.greatest(probability, F.lit(EPS)), F.lit(1.0 - EPS))
    return -(target * F.log(q) + (F.lit(1.0) - target) * F.log(F.lit(1.0) - q))


def log_loss(scored: DataFrame, probability: str = "probability", target: str = "target") -> DataFrame:
    """Rows and mean clipped loss over rows with a target and a non-NaN probability."""
    ok = scored.filter(F.col(target).isNotNull() & ~F.isnan(F.col(probability)))
    return ok.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.avg(clipped_loss(F.col(probability), F.col(target))), F.lit(0.0)).alias("loss"))


_SHARD_SCHEMA = "n long, loss_sum double, params array<double>"
SHARD = "_shard"


def train_epoch(rows: DataFrame, net: Network, lr: float, seed: int, epoch: int, *,
                features: str = "features", target: str = "target", order_key: str = "conn_id",
                n_shards: int = SHARDS) -> tuple[Network, float, int]:
    """One shuffled pass over ``rows`` from ``net``; returns the averaged
    network, the mean loss of the pass and the number of rows."""
    start = net.flat()
    template = net

    def run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, n, total = template.with_flat(start), 0, 0.0
        for batch in batches:
            x, y = (batch.column(c) for c in (features, target))
            x = x.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(y), template.layers[0].n_in)
            total += local.train_rows(x, y.to_numpy(zero_copy_only=False).astype(float), lr)
            n += len(y)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "loss_sum": [total], "params": [local.flat().tolist()]})

    # Rows placed by ``shard_rows`` stay where they are. Each partition is one shard, so the mixed order comes first
    # in the sort: most rows then differ in the first 8 bytes that it compares.
    placed = rows if SHARD in rows.columns else shard_rows(rows, n_shards, seed, order_key)
    mix = F.xxhash64(F.lit(seed), F.lit(epoch), F.col(order_key))
    shards = (placed.select(features, target, order_key, mix.alias("_order"))
              .sortWithinPartitions("_order", order_key).select(features, target).mapInArrow(run_shard, _SHARD_SCHEMA))
    summary = (shards.select("n", "loss_sum", array_to_vector("params").alias("_p"))
               .agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"),
                    vector_to_array(Summarizer.mean(F.col("_p"), F.col("n").cast("double"))).alias("params"))
               .collect()[0])
    n = int(summary["n"] or 0)
    if n == 0:
        return net.copy(), 0.0, 0
    return net.with_flat(np.array(summary["params"], dtype=float)), float(summary["loss_sum"]) / n, n


def shard_rows(rows: DataFrame, n_shards: int, seed: int, order_key: str = "conn_id") -> DataFrame:
    """``rows`` with a fixed seeded shard, each in a partition of its own, so
    that a pass per shard needs no further exchange. Hashing the shards, or
    sampled range bounds, would pair some and leave other partitions idle."""
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), F.col(order_key)), F.lit(n_shards))
    return rows.withColumn(SHARD, shard).repartitionById(n_shards, F.col(SHARD).cast("int"))


def fit(rows: DataFrame, sizes: Sequence[int] = (22, 12, 1), activations: Sequence[str] = ("relu", "sigmoid"),
        *, lr: float = 0.02, epochs: int = 5, seed: int = 42, shards: int = SHARDS,
        features: str = "features", target: str = "target", order_key: str = "conn_id",
        initial: Network | None = None) -> tuple[Network, list[tuple[int, float]]]:
    """Train from a seeded start (or ``initial``) for ``epochs`` passes; returns
    the network and (epoch, mean loss) pairs."""
    data = shard_rows(rows.select(features, target, order_key), shards, seed, order_key).persist(StorageLevel.DISK_ONLY)
    try:
        net = initial.copy() if initial is not None else Network.initial(sizes, activations, seed)
        losses = []
        for epoch in range(1, epochs + 1):
            net, loss, _ = train_epoch(data, net, lr, seed, epoch, features=features, target=target,
                                       order_key=order_key, n_shards=shards)
            losses.append((epoch, loss))
        return net, losses
    finally:
        data.unpersist()
