"""Toxicity: a convolutional text classifier over hashed word embeddings.

A word's embedding joins the vectors of several hash buckets, two of the word and two of
its first four letters, so inflected forms share a part and one chance collision is not
enough to look like another word. Filters of several widths slide over the words, each
keeps its maximum over the text, and a logistic layer weighs the maxima. Tasks train it in
numpy on parts of the labelled texts, and their weights are averaged. Thresholds are set per language, guessed from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.graphs import filter_of, holds
from quarry.session import stored

BUCKETS = 1 << 16
TABLES = 4
SIZE = 3
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Frequent function words, from which the language of a text is guessed.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with was on be by are this from",
    "de": "der die das und ist nicht ein eine zu den mit von auf für dem im",
    "fr": "le les des et est une dans pour qui pas sur au avec du ce",
    "es": "el los las del y en un una por con para se su al lo",
}


def _word_buckets(data: np.ndarray) -> np.ndarray:
    """A row per hash table, a column per word: the word's bucket in each table."""
    starts, ends = W.split_words(data, W.LETTER_BYTES)
    prefixes = W.prefix_hashes(data, W.FOLDED_BYTE_VALUES)
    whole = W.span_hashes(prefixes, starts, ends)
    stem = W.mix(W.span_hashes(prefixes, starts, np.minimum(starts + 4, ends)) + np.uint64(1))
    parts = (whole, whole >> np.uint64(20), stem, stem >> np.uint64(20))
    return np.array([(p & np.uint64(BUCKETS - 1)).astype(np.int32) for p in parts]).reshape(TABLES, len(starts))


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, np.int8)
    for i, listed in enumerate(FUNCTION_WORDS.values(), start=1):
        table[_word_buckets(W.as_bytes(listed.encode()))[0]] = i
    return table


_LANGUAGE_OF = _language_table()


def _language(buckets: np.ndarray) -> int:
    """1 and up: the language with the most function words in the text; 0: none found."""
    hits = np.bincount(_LANGUAGE_OF[buckets[0]], minlength=len(FUNCTION_WORDS) + 1)
    hits[0] = 0
    return int(hits.argmax()) if hits.any() else 0


#: Where each table starts when all stand below one another.
_FIRST_ROWS = np.arange(TABLES) * BUCKETS


@dataclass
class ConvModel:
    """Embedding tables, filters (width x embedding, filter) per width, output layer, thresholds."""

    tables: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    thresholds: np.ndarray

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        """A row per word and empty ones for the widest filter to end on."""
        embedded = np.zeros((buckets.shape[1] + max(WIDTHS) - 1, TABLES * SIZE), np.float32)
        rows = buckets.T + _FIRST_ROWS
        embedded[: len(rows)] = self.tables.reshape(-1, SIZE).take(rows.ravel(), axis=0).reshape(-1, TABLES * SIZE)
        return embedded

    def pool(self, embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's rectified maximum over the text and where it stands."""
        n, size = len(embedded) - max(WIDTHS) + 1, TABLES * SIZE
        if n <= 0:
            return np.zeros(FILTERS * len(WIDTHS), np.float32), np.zeros(FILTERS * len(WIDTHS), np.int64)
        tops, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            response = embedded[:n] @ weights[:size]
            for k in range(1, width):
                response += embedded[k : k + n] @ weights[k * size : (k + 1) * size]
            at = response.argmax(axis=0)
            places.append(at)
            tops.append(np.maximum(response[at, np.arange(FILTERS)] + bias, 0))
        return np.concatenate(tops), np.concatenate(places)

    def logit(self, buckets: np.ndarray) -> float:
        return float(self.pool(self.embed(buckets))[0] @ self.output[:-1] + self.output[-1])

    def score(self, text: bytes | None) -> float:
        buckets = _word_buckets(W.as_bytes(text))
        return float(1 / (1 + np.exp(-np.clip(self.logit(buckets) - self.thresholds[_language(buckets)], -50, 50))))


def _documents(batch: pd.DataFrame) -> list[np.ndarray]:
    return [_word_buckets(W.as_bytes(text)) for text in batch["data"]]


def _initial_tables(rows: DataFrame, seed: np.random.Generator) -> np.ndarray:
    """Start from each bucket's log odds of standing in a toxic text; rare buckets stay zero."""

    def count(batches):
        # The last column counts the texts themselves.
        seen = np.zeros((2, TABLES * BUCKETS + 1), np.int64)
        for batch in batches:
            for buckets, label in zip(_documents(batch), batch["label"], strict=True):
                for t, row in enumerate(buckets):
                    seen[label, t * BUCKETS + np.unique(row)] += 1
                seen[label, -1] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"bucket": used, "clean": seen[0, used], "toxic": seen[1, used]})

    counts = rows.mapInPandas(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.toArrow().to_pandas()
    seen = np.zeros((2, TABLES * BUCKETS + 1))
    seen[:, counts["bucket"]] = counts[["clean", "toxic"]].T
    totals, seen = np.maximum(seen[:, -1], 1), seen[:, :-1].reshape(2, TABLES, BUCKETS)
    odds = np.log((seen[1] + 0.5) / (totals[1] + 1)) - np.log((seen[0] + 0.5) / (totals[0] + 1))
    tables = (0.05 * seed.standard_normal((TABLES, BUCKETS, SIZE))).astype(np.float32)
    tables[..., 0] = np.clip(odds, -1, 5) / 5
    tables[seen.sum(axis=0) < 4] = 0
    return tables


def _initial_weights(tables: np.ndarray, seed: np.random.Generator) -> list[np.ndarray]:
    """All that training changes: tables, filters and biases per width, output layer, and Adagrad's sums but for the tables."""
    width = TABLES * SIZE
    filters = [(0.1 * seed.standard_normal((w * width, FILTERS))).astype(np.float32) for w in WIDTHS]
    for w, weights in zip(WIDTHS, filters, strict=True):
        weights[: w * width : SIZE] += 1 / w
    biases = [np.full(FILTERS, -1.0, np.float32) for _ in WIDTHS]
    output = np.full(FILTERS * len(WIDTHS) + 1, 0.1, np.float32)
    output[-1] = -1.0
    return [tables, *filters, *biases, output, *(np.full_like(a, 1e-2) for a in (*filters, *biases, output))]


def _model(weights: list[np.ndarray]) -> ConvModel:
    n = len(WIDTHS)
    return ConvModel(weights[0], weights[1 : n + 1], weights[n + 1 : 2 * n + 1], weights[2 * n + 1], np.zeros(len(FUNCTION_WORDS) + 1))


def _learn(weights: list[np.ndarray], documents: list[np.ndarray], y: np.ndarray, rate: float) -> None:
    """Adagrad over single documents, in place."""
    model, squares, width = _model(weights), weights[2 * len(WIDTHS) + 2 :], TABLES * SIZE
    tables, filters, biases, output = model.tables, model.filters, model.biases, model.output

    def step(array: np.ndarray, square: np.ndarray, gradient: np.ndarray) -> None:
        square += gradient * gradient
        array -= rate * gradient / np.sqrt(square)

    for buckets, label in zip(documents, y, strict=True):
        embedded = model.embed(buckets)
        tops, places = model.pool(embedded)
        logit = tops @ output[:-1] + output[-1]
        error = 1 / (1 + np.exp(-np.clip(logit, -50, 50))) - label
        if abs(error) < 0.01:
            continue
        through = error * output[:-1] * (tops > 0)
        step(output, squares[-1], np.append(error * tops, error))
        touched, changes = [], []
        for k, w in enumerate(WIDTHS if buckets.shape[1] else ()):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            delta = through[part].astype(np.float32)
            at = places[part] + np.arange(w)[:, None]
            patch = embedded[at].transpose(0, 2, 1).reshape(w * width, FILTERS)
            inside = at < buckets.shape[1]
            touched.append(buckets[:, at[inside]].T + _FIRST_ROWS)
            changes.append((filters[k] * delta).reshape(w, TABLES, SIZE, FILTERS).transpose(0, 3, 1, 2)[inside])
            step(filters[k], squares[k], patch * delta)
            step(biases[k], squares[len(WIDTHS) + k], delta)
        if touched:
            np.subtract.at(tables.reshape(-1, SIZE), np.concatenate(touched), 0.01 * np.concatenate(changes))


def train_convolution(rows: DataFrame, *, epochs: int = 6, rate: float = 0.05) -> ConvModel:
    """Train on every row of `rows`: part, held, label and data, a text's bytes, stored part by part.

    In each epoch every part goes on from the same weights, and each weight then moves by the
    mean of the changes in those parts that changed it. Rows that are `held` only help to set
    the thresholds, which so see texts that are new to the model.
    """
    seed = np.random.default_rng(7)
    train = rows.where("not held")
    weights = _initial_weights(_initial_tables(train, seed), seed)
    cuts = np.cumsum([a.size for a in weights])
    shapes = [a.shape for a in weights]

    def unpacked(flat: np.ndarray) -> list[np.ndarray]:
        return [a.reshape(shape) for a, shape in zip(np.split(flat[: cuts[-1]], cuts[:-1]), shapes, strict=True)]

    # Weights travel in groups, one for each bucket of a table.
    flat = np.concatenate([a.ravel() for a in weights])
    flat = np.append(flat, np.zeros(-len(flat) % SIZE, np.float32))
    moves = [f"move_{i}" for i in range(SIZE)]

    for epoch in range(epochs):
        def learn(batches, start=flat, epoch=epoch):
            own, current = start.copy(), None

            def changes():
                moved = (own - start).reshape(-1, SIZE)
                at = np.flatnonzero(moved.any(axis=1))
                return pd.DataFrame({"place": at, **{c: moved[at, i].astype(float) for i, c in enumerate(moves)}})

            for batch in batches:
                for part, texts in batch.groupby("part"):
                    if current is not None and part != current:
                        yield changes()
                        own = start.copy()
                    current = part
                    texts = texts.iloc[np.random.default_rng(epoch).permutation(len(texts))]
                    _learn(unpacked(own), _documents(texts), texts["label"].to_numpy(), rate)
            if current is not None:
                yield changes()

        changed = train.mapInPandas(learn, f"place long, {', '.join(f'{c} double' for c in moves)}")
        changed = changed.groupBy("place").agg(*(F.avg(c).alias(c) for c in moves)).toArrow().to_pandas()
        flat = flat.copy()
        flat.reshape(-1, SIZE)[changed["place"]] += changed[moves].to_numpy(np.float32)

    model = _model(unpacked(flat))
    model.thresholds[:] = _thresholds(rows, model)
    return model


def _thresholds(rows: DataFrame, model: ConvModel) -> np.ndarray:
    """Each language's threshold from the logits of all rows, counted in steps of a thousandth."""

    def judge(batches):
        for batch in batches:
            documents = _documents(batch)
            logits = np.clip([model.logit(d) for d in documents], -50, 50)
            yield pd.DataFrame({"language": [_language(d) for d in documents], "step": np.round(logits * 1000).astype(np.int64), "label": batch["label"]})

    counts = rows.mapInPandas(judge, "language int, step long, label int").groupBy("language", "step").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")
    ).toArrow().to_pandas()
    overall = _best_threshold(counts)
    own = {language: part for language, part in counts.groupby("language") if min(part["clean"].sum(), part["toxic"].sum()) >= 10}
    return np.array([_best_threshold(own[i]) if i in own else overall for i in range(len(model.thresholds))])


def _best_threshold(counts: pd.DataFrame) -> float:
    """The middle of the widest-margin cut with the highest balanced accuracy."""
    counts = counts.groupby("step")[["clean", "toxic"]].sum()
    if not len(counts) or min(counts.sum()) == 0:
        return 0.0
    passed = counts.cumsum() / counts.sum()
    logits, right = counts.index.to_numpy() / 1000, (passed["clean"] + 1 - passed["toxic"]).to_numpy()
    gaps = np.append(np.diff(logits), 0)
    at = int(np.lexsort((gaps, np.round(right, 6)))[-1])
    return float(logits[at] + gaps[at] / 2)


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts that have a label, from rows in which each document's label stands before its texts."""
    last = None
    for batch in batches:
        rows = pd.concat([last, batch]) if last is not None else batch
        rows["label"] = rows.groupby("doc_id", sort=False)["label"].ffill()
        last = rows.iloc[-1:].assign(is_text=False, data=None)
        yield rows.loc[rows["is_text"] & rows["label"].notna(), ["place", "label", "data", "part", "held"]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, part_rows: int = 4_000) -> ConvModel:
    """Train on every labelled document, in parts of about `part_rows` that learn side by side.

    The labelled texts are stored once; only weights, counts and a filter, all of a fixed size,
    reach the driver. A label with no rows leaves a model without opinion.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    parts = -(-known.count() // part_rows) or 1
    # Most texts without a label stay out of the join.
    wanted = filter_of(known.select(F.xxhash64("doc_id").alias("key")))

    @F.pandas_udf("boolean")
    def may_have_label(keys: pd.Series) -> pd.Series:
        return pd.Series(holds(wanted, keys.to_numpy()))

    texts = docs.select("doc_id", F.lit(None).cast("int").alias("label"), F.col("text").cast("binary").alias("data"), F.lit(True).alias("is_text"))
    given = known.select("doc_id", "label", F.lit(None).cast("binary").alias("data"), F.lit(False).alias("is_text"))
    # Labels go where the part of their text is put together, so texts are shuffled only once.
    rows = texts.where(may_have_label(F.xxhash64("doc_id"))).union(given).withColumn("place", F.xxhash64("doc_id"))
    rows = rows.withColumns({"part": F.pmod("place", F.lit(parts)).cast("int"), "held": F.pmod(F.shiftright("place", 32), F.lit(5)) == 4})
    rows = rows.repartitionById(parts, "part").sortWithinPartitions("part", "place", "doc_id", "is_text", "data")
    texts = rows.mapInPandas(_labelled, "place long, label int, data binary, part int, held boolean")
    return train_convolution(stored(texts, "training-texts"))


def score_toxicity(docs: DataFrame, model: ConvModel, *, column: str = "toxicity") -> DataFrame:
    """Add a column with each whole text's toxicity from 0 to 1; 0.5 is its language's threshold.

    A null text counts as an empty one. Other columns and repeated rows pass unchanged.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.withColumn(column, score(F.col("text").cast("binary")))
