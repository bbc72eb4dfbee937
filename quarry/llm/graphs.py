"""Shared steps for matching across a whole corpus: fixed-size key filters and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Size of a filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
_ROW_BITS = 32_768


def filter_of(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit set of a given size, a power of two, over the numbers in column `key`.

    Tasks that rescan a corpus use it to leave out what surely has no partner. A false hit
    only costs work, so results don't depend on how full it is.
    """
    bit = F.pmod("key", F.lit(bits))
    rows = keys.groupBy((bit / _ROW_BITS).cast("int").alias("row")).agg(
        F.expr(f"bitmap_construct_agg(pmod(key, {_ROW_BITS}))").alias("bits")
    )
    out = np.zeros((bits // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows.collect():
        out[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be in the filter."""
    bit = keys % (8 * len(bits))
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def components(edges: DataFrame) -> DataFrame:
    """Connected components of `edges` (columns a and b): columns node and root, its smallest node.

    Alternates the large-star and small-star steps, which hang every node's neighbours on
    its smallest one, until nothing changes. Each round is stored in the shared scratch
    folder, so a lost executor never repeats earlier rounds. Nodes without edges are absent.
    """
    spark = edges.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "edges")
        frame.where("a != b").distinct().write.parquet(path)
        frame = spark.read.parquet(path)
        return frame, tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def with_smallest(frame: DataFrame) -> DataFrame:
        return frame.join(frame.groupBy("a").agg(F.min("b").alias("m")), "a")

    current, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = with_smallest(current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        large = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        small = with_smallest(large.where("a != b"))
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        current, changed = stored(small)
        if changed == state:
            break
        state = changed
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """One frame per group from batches that are sorted by `column` within a partition."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[column].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(batch)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if held and start < end and held[0][column].iloc[0] != values[start]:
                yield pd.concat(held)
                held = []
            if start < end:
                held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held)
