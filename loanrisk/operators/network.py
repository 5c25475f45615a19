"""Dense ReLU network with a sigmoid output: scoring and data-parallel training.

Weights live in a table with one row per (layer, unit, input_index), input
index -1 being the bias. The table's size is fixed by the layer sizes, not by
the data; it is read once (with a size check) and the forward pass runs as
an Arrow-batched pandas UDF: one NumPy matrix product per layer and batch,
with the weights shipped inside the function.

Training uses local updates with model averaging: the rows are hash
partitioned by loan id into partitions of bounded size; each round broadcasts
the weights, every partition runs one shuffled epoch of mini-batch Adam in
NumPy (`mapInPandas`) and returns its weights and Adam moments multiplied by
its row count; Spark sums those vectors and the driver divides by the total.
Only fixed-size weight vectors cross the network, never rows.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.features import NETWORK_FEATURES, refuse_outcomes

MAX_PARAMETERS = 1_000_000

# Functions shipped to executors (training epochs) are pickled by value, so
# executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHT_SCHEMA = "layer int, unit int, input_index int, weight double"


@dataclass
class Network:
    """Layer weights (units x inputs) and biases; hidden layers ReLU, last sigmoid."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    features: list[str] = field(default_factory=lambda: list(NETWORK_FEATURES))

    @property
    def sizes(self) -> list[int]:
        return [self.weights[0].shape[1]] + [w.shape[0] for w in self.weights]

    def to_rows(self) -> list[tuple[int, int, int, float]]:
        rows = []
        for li, (w, b) in enumerate(zip(self.weights, self.biases), start=1):
            for u in range(w.shape[0]):
                rows.append((li, u, -1, float(b[u])))
                for i in range(w.shape[1]):
                    rows.append((li, u, i, float(w[u, i])))
        return rows

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(self.weights, self.biases)])

    def with_flat(self, vec: np.ndarray) -> Network:
        ws, bs, pos = [], [], 0
        for w, b in zip(self.weights, self.biases):
            ws.append(vec[pos : pos + w.size].reshape(w.shape))
            pos += w.size
            bs.append(vec[pos : pos + b.size].copy())
            pos += b.size
        return Network(ws, bs, list(self.features))

    def forward(self, x: np.ndarray) -> np.ndarray:
        a = x
        for li, (w, b) in enumerate(zip(self.weights, self.biases)):
            z = a @ w.T + b
            a = np.maximum(z, 0.0) if li < len(self.weights) - 1 else 1.0 / (1.0 + np.exp(-z))
        return a[:, 0]


def network_from_table(weights: DataFrame, features=NETWORK_FEATURES, max_parameters: int = MAX_PARAMETERS) -> Network:
    """Read a weight table into a Network, refusing tables above the size bound."""
    rows = weights.select("layer", "unit", "input_index", "weight").limit(max_parameters + 1).collect()
    if len(rows) > max_parameters:
        raise ValueError(f"weight table has more than {max_parameters} rows")
    layers = sorted({r["layer"] for r in rows})
    ws, bs = [], []
    for layer in layers:
        mine = [r for r in rows if r["layer"] == layer]
        units = max(r["unit"] for r in mine) + 1
        inputs = max(r["input_index"] for r in mine) + 1
        w = np.zeros((units, inputs))
        b = np.zeros(units)
        for r in mine:
            if r["input_index"] < 0:
                b[r["unit"]] = r["weight"]
            else:
                w[r["unit"], r["input_index"]] = r["weight"]
        ws.append(w)
        bs.append(b)
    if ws and ws[0].shape[1] != len(features):
        raise ValueError(f"network takes {ws[0].shape[1]} inputs but {len(features)} features were named")
    return Network(ws, bs, list(features))


def network_table(spark: SparkSession, net: Network) -> DataFrame:
    return spark.createDataFrame(net.to_rows(), WEIGHT_SCHEMA)


def score(df: DataFrame, net: Network, inputs: list | None = None, output: str = "p") -> DataFrame:
    """Append the network's probability as column `output`.

    `inputs` are the input columns (names or expressions) in model order,
    defaulting to the network's feature names. The forward pass is a NumPy
    matrix product per Arrow batch; the weights (fixed size) travel with the
    function. A row with a missing input gets a NULL score.
    """
    inputs = [F.col(c) if isinstance(c, str) else c for c in (inputs or net.features)]
    weights = [w.tolist() for w in net.weights]
    biases = [b.tolist() for b in net.biases]

    @F.pandas_udf("double")
    def forward(*columns: pd.Series) -> pd.Series:
        a = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in columns])
        last = len(weights) - 1
        for i, (w, b) in enumerate(zip(weights, biases)):
            z = a @ np.asarray(w).T + np.asarray(b)
            a = np.maximum(z, 0.0) if i < last else 1.0 / (1.0 + np.exp(-z))
        return pd.Series(a[:, 0])

    present = F.lit(True)
    for c in inputs:
        present = present & c.isNotNull()
    return df.withColumn(output, F.when(present, forward(*[c.cast("double") for c in inputs])))


# --- training -----------------------------------------------------------------


@dataclass
class AdamSettings:
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7


def initial_network(sizes: list[int], seed: int, positive_rate: float | None, features) -> Network:
    """Normal weights whose deviation follows the number of inputs, so that signals keep
    their size from layer to layer, and zero biases; the output bias starts at the log-odds of the positive rate, so rare positives do not start at p = 0.5."""
    rng = np.random.default_rng(seed)
    ws = [rng.normal(0.0, math.sqrt(2.0 / sizes[i]), size=(sizes[i + 1], sizes[i])) for i in range(len(sizes) - 1)]
    bs = [np.zeros(sizes[i + 1]) for i in range(len(sizes) - 1)]
    if positive_rate is not None and 0.0 < positive_rate < 1.0:
        bs[-1][:] = math.log(positive_rate / (1.0 - positive_rate))
    return Network(ws, bs, list(features))


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    acts, zs = [x], []
    a = x
    for li, (w, b) in enumerate(zip(net.weights, net.biases)):
        z = a @ w.T + b
        zs.append(z)
        a = np.maximum(z, 0.0) if li < len(net.weights) - 1 else 1.0 / (1.0 + np.exp(-z))
        acts.append(a)
    delta = (acts[-1][:, 0] - y)[:, None] / len(y)
    grads_w, grads_b = [None] * len(net.weights), [None] * len(net.weights)
    for li in range(len(net.weights) - 1, -1, -1):
        grads_w[li] = delta.T @ acts[li]
        grads_b[li] = delta.sum(axis=0)
        if li > 0:
            delta = (delta @ net.weights[li]) * (zs[li - 1] > 0)
    return [np.concatenate([gw.ravel(), gb]) for gw, gb in zip(grads_w, grads_b)]


def local_epoch(
    net: Network, m: np.ndarray, v: np.ndarray, t: int, x: np.ndarray, y: np.ndarray, batch_size: int,
    adam: AdamSettings, rng: np.random.Generator,
):
    """One shuffled pass of mini-batch Adam over (x, y); returns the new state."""
    params = net.flat()
    order = rng.permutation(len(y))
    for start in range(0, len(y), batch_size):
        idx = order[start : start + batch_size]
        current = net.with_flat(params)
        g = np.concatenate(_gradients(current, x[idx], y[idx]))
        t += 1
        m = adam.beta1 * m + (1 - adam.beta1) * g
        v = adam.beta2 * v + (1 - adam.beta2) * g * g
        m_hat = m / (1 - adam.beta1**t)
        v_hat = v / (1 - adam.beta2**t)
        params = params - adam.learning_rate * m_hat / (np.sqrt(v_hat) + adam.epsilon)
    return params, m, v, t


def _epoch_function(template: Network, state: tuple, epoch: int, seed: int, batch_size: int, adam: AdamSettings):
    params, m, v, t = state
    features = list(template.features)

    def run(batches):
        from pyspark import TaskContext

        frames = [b for b in batches]
        if not frames:
            return
        data = pd.concat(frames, ignore_index=True)
        if data.empty:
            return
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, epoch, part])
        x = data[features].to_numpy(dtype=float)
        y = data["label"].to_numpy(dtype=float)
        net = template.with_flat(np.asarray(params))
        # Score the incoming (averaged) weights first: that is the previous
        # epoch's result, so no separate evaluation job is needed.
        p = np.clip(net.forward(x), 1e-7, 1 - 1e-7)
        loss_sum = float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum())
        correct = int(((p > 0.5) == (y > 0.5)).sum())
        new_params, new_m, new_v, new_t = local_epoch(
            net, np.asarray(m), np.asarray(v), int(t), x, y, batch_size, adam, rng
        )
        # One summable vector per partition: state weighted by row count, then
        # the step count (weighted), the row count, the loss sum and the hits.
        n = len(y)
        summed = np.concatenate([new_params * n, new_m * n, new_v * n, [new_t * n, n, loss_sum, correct]])
        yield pd.DataFrame({"s": [summed.tolist()]})

    return run


@dataclass
class TrainingResult:
    network: Network
    history: list[tuple[int, float, float]]


def fit_network(
    df: DataFrame,
    features=NETWORK_FEATURES,
    hidden=(16, 20, 20),
    epochs: int = 10,
    batch_size: int = 32,
    seed: int = 0,
    adam: AdamSettings | None = None,
    rows_per_partition: int = 32768,
    key: str = "loan_identifier",
    allow_outcomes: bool = False,
) -> TrainingResult:
    """Train on rows with every feature present; returns the network and the
    (epoch, loss, accuracy) history over the training rows after each epoch."""
    if not allow_outcomes:
        refuse_outcomes(list(features))
    adam = adam or AdamSettings()
    cond = F.col("label").isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    rows = df.where(cond).select(key, F.col("label").cast("double").alias("label"), *[F.col(c).cast("double") for c in features])
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("no complete rows to train on")
    parts = math.ceil(n / rows_per_partition)
    train = rows.repartition(parts, key).sortWithinPartitions(key).persist()
    try:
        net = initial_network([len(features), *hidden, 1], seed, stats["rate"], features)
        size = len(net.flat())
        state = (net.flat(), np.zeros(size), np.zeros(size), 0)
        history = []
        for epoch in range(1, epochs + 1):
            fn = _epoch_function(net, state, epoch, seed, batch_size, adam)
            sums = _sum_vectors(train.mapInPandas(fn, "s array<double>"), 3 * size + 4)
            steps_n, total, loss_sum, correct = sums[3 * size :]
            if epoch > 1:
                history.append((epoch - 1, float(loss_sum / total), float(correct / total)))
            state = (
                sums[:size] / total,
                sums[size : 2 * size] / total,
                sums[2 * size : 3 * size] / total,
                int(round(steps_n / total)),
            )
            net = net.with_flat(state[0])
        loss, acc = evaluate(train, net)
        history.append((epochs, loss, acc))
    finally:
        train.unpersist()
    return TrainingResult(net, history)


def _sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Element-wise sum of the per-partition vectors, computed by Spark, so the
    driver receives one fixed-size vector however many partitions there are."""
    cells = vectors.select(F.posexplode("s").alias("pos", "x")).groupBy("pos").agg(F.sum("x").alias("x"))
    out = np.zeros(length)
    for row in cells.collect():
        out[row["pos"]] = row["x"]
    return out


def evaluate(rows: DataFrame, net: Network) -> tuple[float, float]:
    """Mean clipped cross-entropy and accuracy at 0.5 over the rows."""
    from loanrisk.functions.columns import cross_entropy

    scored = score(rows.select("label", *net.features), net)
    r = scored.agg(
        F.avg(cross_entropy("label", "p")).alias("loss"),
        F.avg(((F.col("p") > 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
    ).first()
    return float(r["loss"]), float(r["acc"])
