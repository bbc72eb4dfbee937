"""Suffix-array deduplication: cut passages that occur more than once in a corpus.

A passage is any run of `length` bytes that also starts somewhere else. Every such window
is filed under an anchor, its k-gram with the smallest hash, so equal windows meet under the
same anchor and a text ships only the stretches around anchors that occur again. Within one
anchor the suffixes to its right, and the prefixes to its left, are put in order by a
mergesort that compares two of them through prefix hashes and a binary search for their
common extension. Neighbours in that order bound the windows that can repeat. What the
hashes claim is verified on the bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.graphs import filter_of, holds

GRAM = 32
_BATCH_BYTES = 1_500_000


def find_anchors(data: np.ndarray, length: int) -> pd.DataFrame:
    """Anchors of a text's windows, each with the run of windows it stands for.

    Columns: key (hash of the anchor's k-gram), seg (hash of the stretch that the windows
    cover), lo (first window), windows (how many) and rel (anchor's place in the stretch).
    """
    count = len(data) - length + 1
    if count <= 0:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "seg", "lo", "windows", "rel")})
    prefixes = W.prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = W.span_hashes(prefixes, at, at + GRAM)
    # The smallest hash of each window, the leftmost of equals, by minima from both block ends.
    span = length - GRAM + 1
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lo = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    windows = np.diff(np.append(lo, count))
    seg = W.span_hashes(prefixes, lo, lo + windows + length - 1)
    return pd.DataFrame({
        "key": grams[anchor[lo]].view(np.int64), "seg": seg.view(np.int64), "lo": lo, "windows": windows, "rel": anchor[lo] - lo,
    })


def split_own_repeats(found: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The distinct stretches of one text, and the runs of windows that it holds several times.

    A text that says the same over and over has as many stretches as repetitions. It takes no
    other text to see that they repeat, and others need only one of each to compare with.
    Runs look like stretches, with a `rel` of -1.
    """
    if len(set(found["seg"].tolist())) == len(found):
        return found, found.iloc[:0]
    again = found[found.duplicated(["key", "seg"], keep=False)]
    lo, ends = again["lo"].to_numpy(), (again["lo"] + again["windows"]).to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], lo[1:] != ends[:-1]])) if len(again) else np.zeros(0, np.int64)
    runs = again.iloc[starts].assign(windows=ends[np.append(starts[1:], len(again))[: len(starts)] - 1] - lo[starts], rel=-1)
    return found.drop_duplicates(["key", "seg"]), runs


class _Collision(Exception):
    """The bytes contradict what equal hashes claimed."""


class _Suffixes:
    """Suffixes of one buffer, compared by prefix hashes up to a given reach each."""

    def __init__(self, data: np.ndarray, at: np.ndarray, reach: np.ndarray, seed: int) -> None:
        values = W.mix(W.BYTE_VALUES + np.uint64(seed))
        self.data, self.at, self.reach, self.prefixes = np.append(data, 0), at, reach, W.prefix_hashes(data, values)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes a and b, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.reach[a], self.reach[b])
        x, y = self.at[a], self.at[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = W.span_hashes(self.prefixes, x, x + middle) == W.span_hashes(self.prefixes, y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix a sorts before, with or after suffix b."""
        n = self.common(a, b)
        x = np.where(n < self.reach[a], self.data[self.at[a] + n].astype(np.int64), -1)
        y = np.where(n < self.reach[b], self.data[self.at[b] + n].astype(np.int64), -1)
        return np.sign(x - y)

    def verify(self, a: np.ndarray, b: np.ndarray, common: np.ndarray) -> None:
        """Check on the bytes that neighbours share what they should and stand in order."""
        for part in np.array_split(np.arange(len(a)), len(a) // 10_000 + 1):
            x, y, n = self.at[a[part]], self.at[b[part]], common[part]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            same = np.array_equal(self.data[np.repeat(x, n) + step], self.data[np.repeat(y, n) + step])
            after = [np.where(n < self.reach[i[part]], self.data[at + n].astype(np.int64), -1) for i, at in ((a, x), (b, y))]
            if not same or (after[0] > after[1]).any() or ((after[0] == after[1]) & (after[0] >= 0)).any():
                raise _Collision

    def sorted_in_groups(self, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes within each run of equal `groups`: all merges of a level at once."""
        order = np.arange(len(groups))
        edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(edges, len(groups)))
        first, size = np.repeat(edges, sizes), np.repeat(sizes, sizes)
        inside = order - first
        width = 1
        while width < sizes.max(initial=0):
            run = inside // width
            other = run ^ 1
            low = np.minimum(other * width, size)
            start, high = low.copy(), np.minimum(low + width, size)
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                sign = self.compare(order[first[active] + middle], order[active])
                before = np.where(run[active] % 2 == 0, sign < 0, sign <= 0)
                low[active] = np.where(before, middle + 1, low[active])
                high[active] = np.where(before, high[active], middle)
            place = first + run // 2 * 2 * width + inside - run * width + low - start
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        return order

    def longest_shared(self, groups: np.ndarray) -> np.ndarray:
        """For each suffix, the longest start it shares with another of its group."""
        order = self.sorted_in_groups(groups)
        shared = np.zeros(len(order) + 1, np.int64)
        pairs = np.flatnonzero(groups[order[1:]] == groups[order[:-1]]) + 1
        shared[pairs] = self.common(order[pairs - 1], order[pairs])
        self.verify(order[pairs - 1], order[pairs], shared[pairs])
        out = np.empty(len(order), np.int64)
        out[order] = np.maximum(shared[:-1], shared[1:])
        return out


def repeated_windows(texts: list[bytes], keys: np.ndarray, rel: np.ndarray, windows: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of distinct stretches repeat in another stretch of the same key.

    Returns the stretch and the window's place in it. `keys` must be sorted. Should the
    bytes contradict a hash, everything is done again with other hashes.
    """
    sizes = np.array([len(t) for t in texts])
    data = W.as_bytes(b"".join(texts))
    offsets = np.cumsum(sizes) - sizes
    anchors = offsets + rel
    try:
        # One direction's arrays are freed before the other's are made.
        right = _Suffixes(data, anchors, np.minimum(sizes - rel, length), seed).longest_shared(keys)
        left = _Suffixes(data[::-1], len(data) - anchors, np.minimum(rel, length), seed).longest_shared(keys)
    except _Collision:
        return repeated_windows(texts, keys, rel, windows, length, seed + 1)
    low, high = np.maximum(rel - left, 0), np.minimum(windows - 1, rel - length + right)
    counts = np.maximum(high - low + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]
    start = offsets[owner] + place
    hashes = W.span_hashes(W.prefix_hashes(data, W.mix(W.BYTE_VALUES + np.uint64(seed))), start, start + length)
    order = np.argsort(hashes, kind="stable")
    pairs = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    a, b = order[pairs], order[pairs + 1]

    # Verify on the bytes: in full where a run of matches begins, then one more byte a step.
    partner = np.full(len(data) + 1, -2, np.int32)
    partner[start[a]] = start[b]
    head = partner[start[a] - 1] != start[b] - 1
    same = bool((data[start[a] + length - 1] == data[start[b] + length - 1]).all())
    for part in np.array_split(np.flatnonzero(head), head.sum() // 10_000 + 1):
        steps = np.arange(length)
        same &= np.array_equal(data[start[a[part]][:, None] + steps], data[start[b[part]][:, None] + steps])
    if not same:
        return repeated_windows(texts, keys, rel, windows, length, seed + 1)
    hit = np.zeros(len(owner), dtype=bool)
    hit[a] = hit[b] = True
    return owner[hit], place[hit]


def _solve(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated windows (text, first, last) among all rows of some keys."""
    known = rows[rows["rel"] < 0]
    rows = rows[rows["rel"] >= 0].sort_values(["key", "seg"], kind="stable").reset_index(drop=True)
    group = rows.groupby(["key", "seg"], sort=False)
    number, copies = group.ngroup().to_numpy(), group["lo"].transform("size").to_numpy()
    copied = pd.concat([known, rows[copies > 1]])
    out = [pd.DataFrame({"text_id": copied["text_id"], "first": copied["lo"], "last": copied["lo"] + copied["windows"] - 1})]
    distinct = rows[(~rows.duplicated(["key", "seg"])) & rows["stretch"].notna()]
    distinct = distinct[distinct.duplicated("key", keep=False)]
    if len(distinct):
        owner, place = repeated_windows(
            list(distinct["stretch"]), distinct["key"].to_numpy(), distinct["rel"].to_numpy(), distinct["windows"].to_numpy(), length,
        )
        starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)])) if len(owner) else owner
        ends = np.append(starts[1:], len(owner)) - 1 if len(owner) else owner
        runs = pd.DataFrame({"number": number[distinct.index.to_numpy()][owner[starts]], "from": place[starts], "to": place[ends]})
        single = rows[copies == 1].assign(number=number[copies == 1]).merge(runs, on="number")
        out.append(pd.DataFrame({"text_id": single["text_id"], "first": single["lo"] + single["from"], "last": single["lo"] + single["to"]}))
    return pd.concat(out)


def find_repeats(docs: DataFrame, *, length: int = 400, max_stretches: int = 50_000) -> DataFrame:
    """Repeated windows per distinct text: text_id (MD5 of its bytes) and `runs` of (first, last).

    Anchors of more than `max_stretches` stretches, equal ones of a text counted once, are spread: their windows are filed
    one by one under their own hashes instead, which gives the same result.
    """
    data = docs.select(F.col("text").cast("binary").alias("data"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [split_own_repeats(find_anchors(W.as_bytes(text), length))[0][["key", "seg"]] for text in batch["data"]]
            if found:
                yield pd.concat(found)

    keys = data.mapInPandas(anchors, "key long, seg long").groupBy("key").agg(
        F.count("*").alias("n"), (F.min("seg") != F.max("seg")).alias("varied")
    ).where("n > 1")
    keys = keys.select(F.col("key"), F.when(F.col("n") > max_stretches, 2).otherwise(F.col("varied").cast("int")).alias("kind"))
    keys = keys.persist()
    again, varied, frequent = filter_of(keys), filter_of(keys.where("kind = 1")), filter_of(keys.where("kind = 2"))
    keys.unpersist()

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, waiting = [], 0
            for text in batch["data"]:
                found, runs = split_own_repeats(find_anchors(W.as_bytes(text), length))
                found = found[holds(again, found["key"].to_numpy())]
                if not len(found) and not len(runs):
                    continue
                spread = holds(frequent, found["key"].to_numpy())
                if spread.any():
                    many = found[spread]
                    lo = np.concatenate([np.arange(a, a + n) for a, n in zip(many["lo"], many["windows"], strict=True)])
                    prefixes = W.prefix_hashes(W.as_bytes(text))
                    own = W.span_hashes(prefixes, lo, lo + length).view(np.int64)
                    found = pd.concat([found[~spread], pd.DataFrame({"key": own, "seg": own, "lo": lo, "windows": 1, "rel": 0})])
                ship = holds(varied, found["key"].to_numpy())
                found["stretch"] = [
                    text[lo : lo + n + length - 1] if s else None for lo, n, s in zip(found["lo"], found["windows"], ship, strict=True)
                ]
                if len(runs):
                    found = pd.concat([found, runs.assign(stretch=None)])
                found["text_id"] = hashlib.md5(text).digest()
                out.append(found)
                waiting += int(found["windows"].sum()) + length * len(found)
                if waiting > _BATCH_BYTES:
                    yield pd.concat(out)
                    out, waiting = [], 0
            if out:
                yield pd.concat(out)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 10_000 + 1):
                rows = batch.iloc[part]
                held.append(rows)
                size += int(rows["stretch"].str.len().sum()) + 50 * len(rows)
                if size > _BATCH_BYTES and rows["key"].iloc[-1] != held[0]["key"].iloc[0]:
                    joined = pd.concat(held)
                    last = joined["key"] == joined["key"].iloc[-1]
                    yield _solve(joined[~last], length)
                    held = [joined[last]]
                    size = int(held[0]["stretch"].str.len().sum()) + 50 * len(held[0])
        if held:
            yield _solve(pd.concat(held), length)

    schema = "key long, seg long, lo long, windows long, rel long, stretch binary, text_id binary"
    met = data.mapInPandas(stretches, schema).repartition("key").sortWithinPartitions("key")
    runs = met.mapInPandas(solve, "text_id binary, first long, last long")
    return runs.groupBy("text_id").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def cut_repeats(docs: DataFrame, *, length: int = 400, column: str = "repeats", **options: int) -> DataFrame:
    """Add a struct column: n_bytes, n_removed, n_spans, removed (start and end of each span), kept, text.

    Every byte covered by a repeated window is removed; windows are judged on the input, not
    on what is left. `kept` holds the other bytes joined. `text` has them as characters, without
    the bytes of characters that a cut went through. A null text counts as an empty one. Other
    columns and repeated rows pass unchanged; a column that is already called `column` is replaced.
    """
    runs = find_repeats(docs, length=length, **options)
    fields = "n_bytes long, n_removed long, n_spans long, removed array<struct<start: long, end: long>>, kept binary, text string"
    layout = pa.struct([
        ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary()), ("text", pa.string()),
    ])

    def cut_one(text: bytes, found: list[dict[str, int]]) -> tuple:
        spans: list[list[int]] = []
        for first, last in map(dict.values, found):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], last + length)
            else:
                spans.append([first, last + length])
        kept = [text[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)], strict=True)]
        removed = [{"start": a, "end": b} for a, b in spans]
        return len(text), sum(b - a for a, b in spans), len(spans), removed, b"".join(kept), "".join(part.decode(errors="ignore") for part in kept)

    @F.arrow_udf(fields)
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = (cut_one(text.as_py() or b"", runs.as_py() or []) for text, runs in zip(texts, found, strict=True))
        return pa.array([dict(zip(layout.names, row, strict=True)) for row in rows], layout)

    # The table's own columns travel in a struct, where no added name can clash with theirs.
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text").cast("binary")
    joined = rows.withColumn("text_id", F.unhex(F.md5(text))).join(runs, "text_id", "left").select("row", cut(text, "runs").alias("cut"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != column]
    return joined.select(*others, F.col("cut").alias(column))
