"""Quality rules: boosted trees over document statistics decide which documents stay.

The trees are trained here, on labelled documents, with a direction fixed for the
statistics whose meaning is known (more repetition can never raise the score). They
are flattened into arrays, so a batch of documents is scored without a Python loop
over trees or rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = [
    "log_words", "chars_per_word", "symbols_per_word", "duplicate_lines", "repeated_words",
    "upper_case", "digits", "exclamations", "punctuation", "distinct_words", "lines_per_word", "longest_word",
]
#: -1: a larger value never raises the score; 0: free.
DIRECTIONS = [0, 0, -1, -1, -1, -1, 0, -1, 0, 0, 0, 0]

_SYMBOLS = list(b"#*$%&|<>")
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]


def document_statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The five counts and the model's statistics of one whole text."""
    data = W.as_bytes(text)
    starts, ends = W.split_words(data)
    n = len(starts)
    per_byte = np.bincount(data, minlength=256)
    words = W.span_hashes(W.prefix_hashes(data), starts, ends)
    characters = int(len(data) - per_byte[128:192].sum() - per_byte[list(W._SPACES)].sum())
    symbols = int(per_byte[_SYMBOLS].sum())
    lines = [line for line in (text or b"").split(b"\n") if line and not line.isspace()]
    duplicates = len(lines) - len(set(lines))

    windows = W.window_hashes(words, 3)
    repeated = 0
    if len(windows) > 1:
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.zeros(n, dtype=bool)
        for at in (order[1:][same], order[:-1][same]):
            for step in range(3):
                again[at + step] = True
        repeated = int(again.sum())

    upper, lower = int(per_byte[65:91].sum()), int(per_byte[97:123].sum())
    size, count = max(characters, 1), max(n, 1)
    return [n, characters, symbols, duplicates, repeated], [
        float(np.log1p(n)), characters / count, symbols / count, duplicates / max(len(lines), 1), repeated / count,
        upper / max(upper + lower, 1), int(per_byte[48:58].sum()) / size, int(per_byte[33]) / count,
        int(per_byte[_PUNCTUATION].sum()) / size, len(np.unique(words)) / count, len(lines) / count,
        float(np.log1p((ends - starts).max(initial=0))),
    ]


@dataclass
class TreeModel:
    """Boosted regression trees as flat node arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.bias + self.value[node].sum(axis=1))))


def train_trees(
    x: np.ndarray, y: np.ndarray, directions: Iterable[int], *,
    trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, smoothing: float = 5.0,
) -> TreeModel:
    """Logistic gradient boosting with histogram splits and monotonic constraints.

    A split on a constrained statistic must order its two sides the right way, and the
    midpoint then bounds everything below it, so the whole tree keeps the direction.
    """
    directions = list(directions)
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T, strict=True)]
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, logits = [], np.full(len(y), bias)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        at, (g, h) = len(nodes), (gradient[rows].sum(), hessian[rows].sum())
        nodes.append([0, 0.0, at, at, rate * float(np.clip(g / (h + smoothing), low, high))])
        best = (1e-6, None)
        for j, cut in enumerate(cuts if level < depth else ()):
            if not len(cut):
                continue
            gl = np.bincount(binned[j][rows], gradient[rows], len(cut) + 1).cumsum()[:-1]
            hl = np.bincount(binned[j][rows], hessian[rows], len(cut) + 1).cumsum()[:-1]
            a, b = (np.clip(s / (t + smoothing), low, high) for s, t in ((gl, hl), (g - gl, h - hl)))
            gain = 2 * (a * gl + b * (g - gl)) - a * a * (hl + smoothing) - b * b * (h - hl + smoothing)
            gain -= g * g / (h + smoothing)
            gain[(directions[j] * (b - a) < 0) | (hl < 1) | (h - hl < 1)] = -np.inf
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (j, k, (a[k] + b[k]) / 2))
        if best[1]:
            j, k, middle = best[1]
            goes_left = binned[j][rows] <= k
            bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}
            (l_low, l_high), (r_low, r_high) = bounds[directions[j]]
            left = grow(rows[goes_left], level + 1, l_low, l_high)
            right = grow(rows[~goes_left], level + 1, r_low, r_high)
            nodes[at][:4] = [j, cuts[j][k], left, right]
        else:
            logits[rows] += nodes[at][4]
        return at

    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-logits))
        gradient, hessian = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    flat = np.array(nodes or [[0, 0, 0, 0, 0]], dtype=float).T
    feature, left, right = (flat[i].astype(np.int64) for i in (0, 2, 3))
    return TreeModel(feature, flat[1], left, right, flat[4], np.array(roots or [0]), depth, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled documents: columns data (UTF-8 bytes) and label.

    Rows are taken in hash order of doc_id, so the choice is the same on every run.
    The labels are cut before the join, which keeps the broadcast side within the bound.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "data", "label")


def fit_quality_trees(docs: DataFrame, labels: DataFrame, *, max_training_rows: int = 20_000) -> TreeModel:
    """Train on at most `max_training_rows` labelled documents.

    Executors compute the statistics; only those numbers reach the driver. Without
    any labelled document the model scores every document 0.5.
    """
    names = ", ".join(f"{c} double" for c in ["label", *STATISTICS])

    def statistics(batches):
        for batch in batches:
            rows = [[label, *document_statistics(data)[1]] for data, label in zip(batch["data"], batch["label"], strict=True)]
            yield pd.DataFrame(rows, columns=["label", *STATISTICS])

    sample = labelled_sample(docs, labels, "quality", max_training_rows).select("data", "label")
    rows = sample.mapInPandas(statistics, names).toPandas().sort_values(["label", *STATISTICS]).to_numpy()
    return train_trees(rows[:, 1:], rows[:, 0], DIRECTIONS)


def apply_quality_rules(
    docs: DataFrame, model: TreeModel, *, min_words: int = 50, max_repeated_percent: int = 50,
    threshold: float = 0.5, column: str = "quality_rules",
) -> DataFrame:
    """Add a struct column: the five counts, base_failed, score and kept.

    A document fails the base rules when it has fewer than `min_words` words or when more
    than `max_repeated_percent` of them stand in three-word windows that occur again.
    Others are kept when the trees score them at `threshold` or more. A null text counts
    as an empty one. All other columns, repeated rows and their order pass unchanged.
    """
    fields = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"

    @F.pandas_udf(fields)
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [document_statistics(text) for text in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS, dtype="int64")
        repeated = 100 * out["n_repeat_words"] > max_repeated_percent * out["n_words"]
        out["base_failed"] = (out["n_words"] < min_words) | repeated
        out["score"] = model.score(np.array([s for _, s in found], dtype=float).reshape(len(found), len(STATISTICS)))
        out["kept"] = ~out["base_failed"] & (out["score"] >= threshold)
        return out

    return docs.withColumn(column, judge(F.col("text").cast("binary")))
