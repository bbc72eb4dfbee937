"""N-gram Jaccard join: group documents whose sets of word n-grams are nearly the same.

Two sets that are similar enough share two of their rarest n-grams, so documents meet in a
block by those and no link is lost. Inside a block the n-grams are hashed into groups, and
the numbers per group are points of an R-tree: the overlap of two sets, or of any two below
two tree nodes, is at most the sum of the smaller counts. Pairs that pass this bound are
verified on the sets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.graphs import components, filter_of, holds, whole_groups
from quarry.session import stored

#: Coordinates of a point and children of a tree node.
GROUPS = 32
FAN = 16
#: Steps of frequency by which members are ordered, and what tells them apart in one filter.
_LEVELS, _LEVEL_MARK = 3, 0x9E3779
#: Sets that share a key are compared pair by pair below this number, and tied to one of them from it on.
_TIED_FROM = 32


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `size` words, A-Z folded to a-z.

    A text of fewer words has its whole sequence as one; a text without words has none.
    """
    data = W.as_bytes(text)
    words = W.span_hashes(W.prefix_hashes(data, W.FOLDED_BYTE_VALUES), *W.split_words(data))
    return np.unique(W.window_hashes(words, min(size, len(words)))) if len(words) else words


def prefix_length(n: int, percent: int) -> int:
    """How many leading members, in any order that all sets share, hold two of a partner's."""
    return min(n - -(-n * percent // 100) + 2, n)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """A set's point: how many members fall into each of the groups."""
    return np.bincount((shingles >> np.uint64(40)) % np.uint64(GROUPS), minlength=GROUPS).astype(np.int32)


def block_keys(shingles: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Members of which any two sets with the wanted similarity share at least two.

    The common order puts members last that are in the filter `frequent`, the most frequent
    at the very end, so that passages found in many texts don't bring those texts together.
    """
    keys = shingles.view(np.int64)
    level = sum(holds(frequent, keys ^ (step * _LEVEL_MARK)).astype(np.int8) for step in range(_LEVELS))
    return keys[np.argsort(level, kind="stable")][: prefix_length(len(keys), percent)]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of one set of its group: the same for all that links join.

    Node pairs of an R-tree over count vectors are opened from the root while the summed
    minima of their largest counts allow a link. Pairs that are already in one group need no
    verification, which keeps large groups of near copies cheap.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    points = np.array([group_counts(s) for s in sets])
    order = np.lexsort([*points.T[::-1], sizes])
    sizes, points = sizes[order], points[order]
    group = np.arange(len(sets))

    def verify(a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if common and 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    group[group == group[j]] = group[i]

    def possible(counts: np.ndarray, least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (100 + percent) * np.minimum(counts[a], counts[b]).sum(axis=1) >= percent * (least[a] + least[b])

    levels = [(points, sizes)]
    while len(levels[-1][0]) > 1:
        counts, least = levels[-1]
        starts = np.arange(0, len(counts), FAN)
        levels.append((np.maximum.reduceat(counts, starts), np.minimum.reduceat(least, starts)))
    verify(np.arange(len(sets) - 1), np.arange(1, len(sets)))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        counts, least = levels[level]
        children = np.arange(FAN)
        for part in np.array_split(np.arange(len(a)), len(a) // 2_000 + 1):
            x = np.repeat(a[part][:, None] * FAN + children, FAN, axis=1).ravel()
            y = np.tile(b[part][:, None] * FAN + children, (1, FAN)).ravel()
            near = (y < len(counts)) & ((x < y) if level == 0 else (x <= y))
            x, y = x[near], y[near]
            if level == 0:
                apart = group[x] != group[y]
                x, y = x[apart], y[apart]
            keep = possible(counts, least, x, y)
            if level == 0:
                verify(x[keep], y[keep])
            elif keep.any():
                descend(level - 1, x[keep], y[keep])

    if len(levels) > 1:
        descend(len(levels) - 2, np.zeros(1, np.int64), np.zeros(1, np.int64))
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def _in_parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Smaller frames, so that only a few texts' sets are in memory at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.md5(shingles.tobytes()).digest()[:8], "little", signed=True)


def _block_edges(keys: DataFrame, many: int) -> DataFrame:
    """Pairs of sets (a, b) that share two keys, and whether they are tied; `keys` has set_id and key.

    Sets that share a key of fewer than `many` sets are paired and counted. Where more share a
    key, each is tied to the first of them at once, so no task emits all pairs of a large group.
    A tie stands for other pairs too and must be kept, however different its two sets are.
    """
    tie = 1 << 32

    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        key, own = rows["key"].to_numpy(), rows["set_id"].to_numpy()
        if not len(key):
            return pd.DataFrame({"a": key, "b": key, "shared": key})
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(heads, len(key)))
        first, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
        large = np.flatnonzero((size >= many) & (np.arange(len(key)) > first))
        left, right, shared = [own[first[large]]], [own[large]], [np.full(len(large), tie)]
        for step in range(1, many - 1):
            at = np.flatnonzero((key[step:] == key[:-step]) & (size[step:] < many))
            left, right, shared = [*left, own[at]], [*right, own[at + step]], [*shared, np.ones(len(at), np.int64)]
        pairs = pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right), "shared": np.concatenate(shared)})
        return pairs.groupby(["a", "b"], as_index=False, sort=False)["shared"].sum()

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = (batch if held is None else pd.concat([held, batch])).drop_duplicates()
            last = rows["key"] == rows["key"].iloc[-1] if len(rows) else []
            held = rows[last]
            if len(held) > many:  # a large group goes on: keep just enough to know it
                yield pair(held)
                held = held.iloc[:many]
            yield pair(rows[~last]) if len(rows) else pair(rows)
        if held is not None and len(held):
            yield pair(held)

    sorted_keys = keys.repartition("key").sortWithinPartitions("key", "set_id")
    pairs = sorted_keys.mapInPandas(meet, "a long, b long, shared long")
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where("shared > 1").select("a", "b", (F.col("shared") >= tie).alias("tied"))


def similar_documents(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, frequent_from: int = 5, tile_bytes: int = 24_000_000,
) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to.

    Two documents link when the Jaccard similarity of their sets is `percent` or more.
    Documents with equal sets are one point. N-grams of about `frequent_from` or more different sets
    count as frequent, which changes the work but no result. A document without words has an empty set and
    links with nothing. Rows without doc_id never name a component.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100: less similar sets may share a single n-gram")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data"))

    def leading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The members that can come to stand first in a set: those with its smallest hashes."""
        for part in _in_parts(batches):
            sets = [shingle_set(text, shingle_words) for text in part["data"]]
            found = [s[: 3 * prefix_length(len(s), percent) // 2 + 1] for s in sets]
            marks = np.array([1 << (_set_id(s) & 63) for s in sets], dtype=np.uint64)
            yield pd.DataFrame({"key": np.concatenate(found).view(np.int64), "mark": np.repeat(marks, [len(s) for s in found]).view(np.int64)})

    # One of 64 marks per set: copies of one text leave the same mark, so they make nothing frequent.
    marked = texts.mapInPandas(leading, "key long, mark long").groupBy("key").agg(F.bit_count(F.bit_or("mark")).alias("sets"))
    steps = [F.when(F.col("sets") >= min(frequent_from * 3**step, 40), F.col("key").bitwiseXOR(F.lit(step * _LEVEL_MARK))) for step in range(_LEVELS)]
    frequent = filter_of(marked.where(steps[0].isNotNull()).select(F.explode(F.array_compact(F.array(*steps))).alias("key")))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["data"], strict=True):
                found = shingle_set(text, shingle_words)
                rows.append((doc_id, len(found), _set_id(found), group_counts(found), block_keys(found, percent, frequent)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "point", "keys"])

    schema = f"doc_id {kind}, n_shingles long, set_id long, point array<int>, keys array<long>"
    described = stored(texts.mapInPandas(describe, schema), "shingle-sets")
    distinct = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    # Pairs whose points rule out a link join no block: chance pairs would chain most of a large corpus together.
    pairs = stored(_block_edges(described.select("set_id", F.explode("keys").alias("key")), _TIED_FROM), "set-pairs")
    points = described.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("point").alias("point"))
    for side in ("a", "b"):
        pairs = pairs.join(points.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("point").alias(f"point_{side}")), side)
    overlap = F.aggregate(F.zip_with("point_a", "point_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    near = (100 + percent) * overlap >= percent * (F.col("n_a") + F.col("n_b"))
    blocks = components(pairs.where(F.col("tied") | near).select("a", "b"))
    blocks = stored(blocks.select(F.col("node").alias("set_id"), F.col("root").alias("block")).join(distinct, "set_id"), "blocks")
    wanted = filter_of(blocks.select(F.col("set_id").alias("key")))

    def ship(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_parts(batches):
            sets = [shingle_set(text, shingle_words) for text in batch["data"]]
            ids = np.array([_set_id(s) for s in sets], dtype=np.int64)
            chosen = np.flatnonzero(holds(wanted, ids))
            yield pd.DataFrame({"set_id": ids[chosen], "shingles": [sets[i].tobytes() for i in chosen]}).drop_duplicates("set_id")

    # A block too large for one task is cut into tiles, and every two tiles meet in one task.
    tiles = blocks.groupBy("block").agg(F.ceil(F.sum("n_shingles") * 8 / tile_bytes).cast("int").alias("tiles"))
    sets = texts.mapInPandas(ship, "set_id long, shingles binary").groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    tile = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int")
    meetings = (
        blocks.select("set_id", "block").join(tiles, "block").join(sets, "set_id")
        .withColumn("own", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "set_id", "shingles")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "meeting"):
            ids = rows["set_id"].to_numpy()
            group = linked_groups([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
            yield pd.DataFrame({"a": ids, "b": ids[group]})

    links = stored(meetings.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(link, "a long, b long"), "links")
    if tiles.where("tiles > 1").isEmpty():
        roots = links.select(F.col("a").alias("set_id"), F.col("b").alias("root"))
    else:
        roots = components(links).select(F.col("node").alias("set_id"), "root")
    labelled = distinct.select("set_id", "doc_id").join(roots, "set_id")
    named = roots.join(labelled.groupBy("root").agg(F.min("doc_id").alias("linked_id")), "root").select("set_id", "linked_id")
    named = distinct.select("set_id", F.col("doc_id").alias("copied_id")).join(named, "set_id", "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("linked_id", "copied_id")).otherwise(F.col("doc_id"))
    return described.drop("keys", "point").join(named, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_per_group(docs: DataFrame, **options: int) -> DataFrame:
    """The documents without those that are linked to one of a smaller doc_id.

    Equal rows count once. Rows without doc_id stay, as they cannot be named as copies.
    """
    groups = similar_documents(docs, **options)
    gone = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates()
