"""Exact top-k search: the largest integer inner products of query vectors with all others.

Candidates are filed in blocks. A block's index holds segments of vectors that have the same
quantised level in the dimensions that vary most, with the range of each component. A segment's
impact on a query is the most that any vector within these ranges could score. Segments are
opened by descending impact, each for all queries at once whose top k it can still change,
and its vectors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.graphs import whole_groups

#: Levels of a component and vectors of a segment.
LEVELS = 4
SEGMENT = 256


class ImpactIndex:
    """One block of vectors in segments, each with the lowest and highest value per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        widest = np.argsort(-vectors.std(axis=0), kind="stable")[:8]
        levels = (vectors[:, widest] - low[widest]) // ((high - low)[widest] // LEVELS + 1)
        order = np.lexsort([ids, *levels.T[::-1]])
        self.segments = []
        for start in range(0, len(ids), SEGMENT):
            rows = order[start : start + SEGMENT]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            self.segments.append((ids[rows], vectors[rows]))
        self.low = np.array([v.min(axis=0) for _, v in self.segments])
        self.high = np.array([v.max(axis=0) for _, v in self.segments])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of (query_id, id, score): each query's k best of the block without its own row.

        Equal scores go to the smaller id. Sums below 2**53 are exact in floating point, which
        is much faster; larger ones are added up as integers.
        """
        largest = max(np.abs(self.low).max(), np.abs(self.high).max()).item() * np.abs(queries).max().item() * queries.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        least = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
        queries = queries.astype(kind)
        impact = np.maximum(queries, 0) @ self.high.T.astype(kind) + np.minimum(queries, 0) @ self.low.T.astype(kind)
        top = np.full((len(queries), k), least, dtype=kind)
        found = []
        for at in np.argsort(-impact.max(axis=0), kind="stable"):
            ids, vectors = self.segments[at]
            asking = np.flatnonzero(impact[:, at] >= top[:, 0])
            scores = queries[asking] @ vectors.T.astype(kind)
            own = np.minimum(np.searchsorted(ids, query_ids[asking]), len(ids) - 1)
            itself = np.flatnonzero(ids[own] == query_ids[asking])
            scores[itself, own[itself]] = least
            lifted = (scores >= top[asking, :1]).any(axis=1)
            asking, scores = asking[lifted], scores[lifted]
            best = np.partition(np.concatenate([top[asking], scores], axis=1), len(ids), axis=1)[:, len(ids) :]
            top[asking] = np.sort(best, axis=1)
            last = top[asking, :1]
            equal = scores == last
            keep = ((scores > last) | (equal & (np.cumsum(equal, axis=1) <= k))) & (scores > least)
            row, column = np.nonzero(keep)
            found.append((asking[row], ids[column], scores[row, column].astype(np.int64)))
        row, ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((ids, -scores, row))
        row, ids, scores = row[order], ids[order], scores[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        return query_ids[row][place < k], ids[place < k], scores[place < k]


def top_k_products(
    queries: DataFrame, vectors: DataFrame, *, k: int = 10, scale: int = 1024, block_rows: int = 8_192, query_rows: int = 8_192,
) -> DataFrame:
    """For each query its k best vectors: query_id, rank from 1, vec_id and score.

    Both inputs have vec_id and embedding. Components become floor(scale * x). Equal scores go
    to the smaller vec_id; a query's own vec_id is no candidate. Rows without vec_id and vectors
    that are null, or hold a null or a non-finite component, take no part; of rows that repeat
    a vec_id one counts. Vectors of different sizes are never compared. Each block of queries meets each
    block of vectors once, and only k rows per query leave a block.
    """
    def whole(frame: DataFrame) -> DataFrame:
        fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        rows = frame.where(F.col("vec_id").isNotNull() & fit & (F.size("embedding") > 0))
        rows = rows.select(F.col("vec_id").cast("long"), numbers.alias("v"), F.size("embedding").alias("size"))
        return rows.groupBy("vec_id", "size").agg(F.min("v").alias("v"))

    asked, candidates = whole(queries), whole(vectors)
    counts = [max(-(-frame.count() // rows), 1) for frame, rows in ((queries, query_rows), (vectors, block_rows))]
    slot = F.xxhash64("vec_id")
    asked = asked.withColumn("q", F.pmod(slot, F.lit(counts[0]))).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(counts[1] - 1))))
    candidates = candidates.withColumn("c", F.pmod(slot, F.lit(counts[1]))).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(counts[0] - 1))))
    columns = [F.xxhash64(F.col("q").cast("int"), F.col("c").cast("int"), "size").alias("meeting"), "vec_id", "v"]
    rows = asked.select(*columns, F.lit(True).alias("asks")).unionByName(candidates.select(*columns, F.lit(False).alias("asks")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "meeting"):
            asks = group["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            numbers, ids = np.stack(group["v"]).astype(np.int64), group["vec_id"].to_numpy()
            index = ImpactIndex(ids[~asks], numbers[~asks])
            asking = np.flatnonzero(asks)
            for part in np.array_split(asking, -(-len(asking) // 1_024)):
                found = index.search(ids[part], numbers[part], k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    parts = counts[0] * counts[1]
    met = rows.repartition(parts, "meeting").sortWithinPartitions("meeting")
    found = met.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
