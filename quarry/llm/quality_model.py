"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every token bucket has a fixed sparse vector of a few +1 and -1. A bucket's word vector
is the sum of its neighbours' sparse vectors over the whole corpus, so tokens used alike
get like vectors. A document is the mean of its tokens' vectors; a two-layer network
turns it into a probability, whose temperature is set on rows left out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.quality_rules import labelled_sample

BUCKETS = 1 << 14
SIZE = 64
NONZERO = 2
REACH = 2
_SHARDS = 64
#: Tokens whose neighbours are counted together, which bounds memory.
_BLOCK = 1 << 19


def _token_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets 1 and up of the runs of letters and of punctuation; 0 stands between texts."""
    starts, ends = W.split_words(data, W.TOKEN_CLASSES)
    hashes = W.span_hashes(W.prefix_hashes(data), starts, ends)
    return (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, the places and signs of its sparse vector; bucket 0 adds nothing."""
    bits = W.mix(np.arange(BUCKETS * NONZERO, dtype=np.uint64).reshape(BUCKETS, NONZERO) + np.uint64(99))
    signs = 1.0 - 2.0 * (bits >> np.uint64(40) & np.uint64(1)).astype(float)
    signs[0] = 0
    return (bits % np.uint64(SIZE)).astype(np.int64), signs


_PLACES, _SIGNS = _index_vectors()


def neighbour_sums(tokens: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of the sparse vectors of tokens up to REACH places away."""
    table = np.zeros(BUCKETS * SIZE)
    for distance in range(1, REACH + 1):
        for own, other in ((tokens[distance:], tokens[:-distance]), (tokens[:-distance], tokens[distance:])):
            for k in range(NONZERO):
                table += np.bincount(own * SIZE + _PLACES[other, k], _SIGNS[other, k], BUCKETS * SIZE)
    table[:SIZE] = 0
    return table.reshape(BUCKETS, SIZE)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from every text. Tasks add up tables of a fixed size, in shards.

    The tables of 64 tasks are added first, then those sums, so no task reads all tables of a shard.
    """

    def count(batches):
        table, waiting, size = np.zeros((BUCKETS, SIZE)), [], 0
        gap = np.zeros(REACH, np.int64)
        for batch in batches:
            for data in batch["data"]:
                waiting += [_token_buckets(W.as_bytes(data)), gap]
                size += len(waiting[-2])
                if size >= _BLOCK:
                    table += neighbour_sums(np.concatenate(waiting))
                    waiting, size = [], 0
        if waiting:
            table += neighbour_sums(np.concatenate(waiting))
        if table.any():
            shards = [part.astype(np.float32).tobytes() for part in np.split(table, _SHARDS)]
            yield pd.DataFrame({"shard": range(_SHARDS), "part": shards})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, part in zip(batch["shard"], batch["part"], strict=True):
                sums[shard] = sums.get(shard, 0) + np.frombuffer(part, np.float32).astype(float)
        if sums:
            yield pd.DataFrame({"shard": list(sums), "part": [s.astype(np.float32).tobytes() for s in sums.values()]})

    schema = "shard int, part binary"
    parts = docs.select(F.col("text").cast("binary").alias("data")).mapInPandas(count, schema)
    table = np.zeros((_SHARDS, BUCKETS // _SHARDS, SIZE), np.float32)
    parts = parts.withColumn("near", F.floor(F.spark_partition_id() / 64))
    near = parts.repartition("shard", "near").mapInPandas(add, schema)
    for row in near.repartition("shard").mapInPandas(add, schema).collect():
        table[row["shard"]] = np.frombuffer(row["part"], np.float32).reshape(-1, SIZE)
    vectors = table.reshape(BUCKETS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def document_vector(text: bytes | None, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of a whole text; zeros when it has no token."""
    counts = np.bincount(_token_buckets(W.as_bytes(text)), minlength=1)
    used = np.flatnonzero(counts)
    return counts[used].astype(np.float32) @ vectors[used] / max(counts.sum(), 1)


@dataclass
class QualityModel:
    """Word vectors, input scaling, two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.column_stack([(x - self.centre) / self.spread, np.ones(len(x))])
        return np.column_stack([np.tanh(x @ self.hidden), np.ones(len(x))]) @ self.output

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train_network(
    vectors: np.ndarray, x: np.ndarray, y: np.ndarray, *, units: int = 24, epochs: int = 40, rate: float = 0.02,
) -> QualityModel:
    """Adam in mini-batches with both labels weighted alike in sum; a fifth sets the temperature."""
    seed = np.random.default_rng(11)
    held = np.arange(len(y)) % 5 == 4
    inputs, targets = x[~held], y[~held]
    model = QualityModel(
        vectors, inputs.mean(axis=0) if len(inputs) else np.zeros(SIZE), inputs.std(axis=0) + 1e-4 if len(inputs) else np.ones(SIZE),
        seed.standard_normal((SIZE + 1, units)) / 8, np.zeros(units + 1),
    )
    scaled = np.column_stack([(inputs - model.centre) / model.spread, np.ones(len(inputs))])
    weight = 0.5 / np.maximum(np.bincount(targets, minlength=2) / max(len(targets), 1), 1e-3)
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in (model.hidden, model.output)]
    t = 0
    for _ in range(epochs):
        for rows in np.array_split(seed.permutation(len(targets)), max(len(targets) // 128, 1)) if len(targets) else ():
            t += 1
            active = np.column_stack([np.tanh(scaled[rows] @ model.hidden), np.ones(len(rows))])
            error = (1 / (1 + np.exp(-np.clip(active @ model.output, -50, 50))) - targets[rows]) * weight[targets[rows]] / len(rows)
            back = np.outer(error, model.output[:-1]) * (1 - active[:, :-1] ** 2)
            for array, (m, v), g in zip((model.hidden, model.output), moments, (scaled[rows].T @ back, active.T @ error), strict=True):
                g = g + 1e-4 * array
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                array -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    if held.any():
        logits, truth = model.logits(x[held]), 2 * y[held] - 1
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(min(choices, key=lambda c: np.logaddexp(0, -truth * logits / c).mean()))
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, max_training_rows: int = 20_000) -> QualityModel:
    """Word vectors from all texts, then the network from at most `max_training_rows` labelled ones."""
    vectors = learn_word_vectors(docs)

    def pooled(batches):
        for batch in batches:
            x = [document_vector(d, vectors).astype(np.float32).tobytes() for d in batch["data"]]
            yield pd.DataFrame({"label": batch["label"], "x": x})

    sample = labelled_sample(docs, labels, "quality", max_training_rows).select("data", "label")
    rows = sample.mapInPandas(pooled, "label int, x binary").toPandas().sort_values(["x", "label"])
    x = np.array([np.frombuffer(b, np.float32) for b in rows["x"]], dtype=float).reshape(len(rows), SIZE)
    return train_network(vectors, x, rows["label"].to_numpy(dtype=np.int64))


def score_quality(docs: DataFrame, model: QualityModel, *, column: str = "quality_score") -> DataFrame:
    """Add a column with the probability that each whole text is of good quality.

    A null text counts as an empty one. Other columns and repeated rows pass unchanged.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([document_vector(text, model.vectors) for text in texts], dtype=float)
        return pd.Series(model.score(x.reshape(len(texts), SIZE)))

    return docs.withColumn(column, score(F.col("text").cast("binary")))
