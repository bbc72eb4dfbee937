"""Best-fit packing: put tokenised documents into as few fixed-size sequences as possible.

Pieces are placed longest first, each into the fullest sequence that still has room for it.
Pieces of one length are interchangeable, so the plan is made on the histogram of lengths, for
groups of equally filled sequences at once. Pieces then look up their place in the plan by their
rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import load_encoding
from quarry.session import scratch_path


def token_pieces(docs: DataFrame, rank_file: str, *, size: int = 1024, end_token: int | None = 2) -> DataFrame:
    """Tokenise each whole text, end it with `end_token` and cut it where it exceeds `size`.

    Returns doc_id, piece, start, length and ids_crc32, the checksum of the piece's ids as
    little-endian 32-bit numbers. The first piece takes the remainder, later ones are full.
    A null text is an empty one; with no end token it has no piece. Repeated rows each count.
    """
    tail = np.array([] if end_token is None else [end_token], dtype="<u4")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.concatenate([np.array(encoding.encode_ordinary(text or ""), dtype="<u4"), tail])
                ends = range(len(ids) - (len(ids) - 1) // size * size, len(ids) + 1, size) if len(ids) else ()
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


@dataclass
class Plan:
    """Groups of equally filled sequences, and per length the runs of places in them."""

    size: int
    sequences: int = 0
    #: Per length, rows of (places before this run, first sequence, places per sequence, offset).
    runs: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    placed: dict[int, int] = field(default_factory=dict)

    def add(self, contents: dict[int, int], sequences: int) -> None:
        """Open `sequences` sequences that each hold `contents`: length to number of pieces."""
        offset = 0
        for length, times in sorted(contents.items(), reverse=True):
            before = self.placed.get(length, 0)
            self.runs.setdefault(length, []).append((before, self.sequences, times, offset))
            self.placed[length] = before + times * sequences
            offset += times * length
        self.sequences += sequences


def plan_sequences(histogram: dict[int, int], size: int) -> Plan:
    """Best fit over all pieces, longest first; `histogram` maps length to pieces."""
    plan = Plan(size)
    left = {length: count for length, count in histogram.items() if count > 0}
    groups: list[tuple[int, dict[int, int], int]] = []  # room, contents, sequences
    for length in sorted(left, reverse=True):
        count = left[length]
        groups.sort(key=lambda group: group[0])
        after = []
        for room, contents, sequences in groups:
            fit = room // length
            used = min(sequences, count // fit) if fit else 0
            if used:
                after.append((room - fit * length, contents | {length: fit}, used))
                count -= used * fit
                sequences -= used
            if fit and count and sequences:
                after.append((room - count * length, contents | {length: count}, 1))
                count, sequences = 0, sequences - 1
            if sequences:
                after.append((room, contents, sequences))
        fit = size // length
        if count >= fit:
            after.append((size - fit * length, {length: fit}, count // fit))
        if count % fit:
            after.append((size - count % fit * length, {length: count % fit}, 1))
        groups = after
    for _, contents, sequences in groups:
        plan.add(contents, sequences)
    return plan


def pack_pieces(pieces: DataFrame, *, size: int = 1024) -> DataFrame:
    """Add sequence_id and offset to each row of `pieces`, which has a `length` up to `size`.

    Sequences are filled without gaps from offset 0. The plan grows with the number of
    distinct lengths, never with the number of pieces. Pieces of one length are ranked in
    buckets, so a frequent length is spread over many tasks. `pieces` is read three times and
    must give the same rows each time: pass a stored table.
    """
    buckets = max(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    per_bucket = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_count"))
    histogram = {row["length"]: row["n"] for row in per_bucket.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    plan = plan_sequences(histogram, size)
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("length", "_bucket", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_row", F.row_number().over(within) - 1).join(before, ["length", "_bucket"])
    runs = {length: np.array(rows, dtype=np.int64).T for length, rows in plan.runs.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            before, first, times, offset = runs[length]
            rank = ranks.to_numpy()[rows]
            run = np.searchsorted(before, rank, side="right") - 1
            number = rank - before[run]
            out[rows, 0] = first[run] + number // times[run]
            out[rows, 1] = offset[run] + number % times[run] * length
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.withColumn("_place", place("length", F.col("_row") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, rank_file: str, *, size: int = 1024, end_token: int | None = 2) -> DataFrame:
    """Tokenise, cut and pack all documents: the columns of `token_pieces` and their places.

    The pieces are stored once in the shared scratch folder, so no text is tokenised twice.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(docs, rank_file, size=size, end_token=end_token).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), size=size)
