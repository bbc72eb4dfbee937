"""Byte-pair encoding and decoding of texts by a published rank file.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel. Two
neighbours agree again at some pre-token boundary inside their overlap; from there on
both go on alike, so the text is stitched at that place and the pieces between two such
places are encoded on their own. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How texts are split before any merge: contractions, words, numbers, symbols, spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), read once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_batch(texts: list[str | None], rank_file: str, pattern: str = SPLIT_PATTERN) -> pa.Array:
    """Token ids of each text as an Arrow list of 32-bit integers; a null text has none."""
    encoding = load_encoding(rank_file, pattern)
    ids = [np.array(encoding.encode_ordinary(text or ""), dtype=np.int32) for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


@cache
def _token_bytes(rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ids, and where each token starts."""
    tokens = {i: load_encoding(rank_file).decode_single_token_bytes(i) for i in load_encoding(rank_file)._mergeable_ranks.values()}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in ordered])])


def decode_batch(lists: pa.ListArray, rank_file: str) -> pa.Array:
    """The joined bytes of each list of token ids; a null list gives null."""
    joined, starts = _token_bytes(rank_file)
    out = []
    for ids in lists:
        ids = None if not ids.is_valid else ids.values.to_numpy()
        if ids is not None:
            sizes = starts[ids + 1] - starts[ids]
            source = np.repeat(starts[ids] - np.cumsum(sizes) + sizes, sizes)
            source += np.arange(len(source))
            out.append(joined[source].tobytes())
        else:
            out.append(None)
    return pa.array(out, pa.binary())


def boundaries(text: str, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Places where a pre-token ends after a visible character.

    Encoding up to such a place and from it gives the same tokens as encoding across it:
    only runs of white space are split by looking at what follows them.
    """
    return [m.end() for m in regex.finditer(pattern, text) if not text[m.end() - 1].isspace()]


def _encode_long(texts: DataFrame, rank_file: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Columns key and ids for distinct texts (columns key and text) of more than one chunk."""

    @F.arrow_udf("array<int>")
    def starts(parts: pa.Array) -> pa.Array:
        """Boundaries in a chunk's first `overlap` characters, read from its own start."""
        return pa.array([[b for b in boundaries(p[: 2 * overlap], pattern) if b <= overlap] for p in parts.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def tails(parts: pa.Array) -> pa.Array:
        """Boundaries after a chunk's own part, but not those that its cut end may have made."""
        found = []
        for part in parts.to_pylist():
            ends = [b - chunk for b in boundaries(part, pattern)]
            found.append([b for b in ends if 0 < b <= overlap and b + chunk < len(part)])
        return pa.array(found, pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def encode(parts: pa.Array) -> pa.Array:
        return encode_batch(parts.to_pylist(), rank_file, pattern)

    at = F.explode(F.sequence(F.lit(0), F.ceil(F.length("text") / chunk).cast("int") - 1))
    parts = texts.select("key", "text", at.alias("chunk")).select(
        "key", "chunk", F.expr(f"substring(text, chunk * {chunk} + 1, {chunk + 2 * overlap})").alias("part")
    ).repartition("key", "chunk")
    seen = parts.select("key", "chunk", starts("part").alias("starts"), tails("part").alias("tails"))
    order = Window.partitionBy("key").orderBy("chunk")
    # The first boundary on which a chunk and the one before it agree; null: they never do.
    shared = F.array_min(F.array_intersect("starts", F.lag("tails").over(order)))
    cuts = seen.select("key", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(shared + F.col("chunk") * chunk).alias("start"))
    cuts = cuts.where("start is not null").withColumn("end", F.lead("start").over(order))
    pieces = texts.join(cuts, "key").select(
        "key", "start", F.expr("substring(text, start + 1, coalesce(end - start, length(text)))").alias("piece")
    )
    encoded = pieces.repartition("key", "start").select("key", "start", encode("piece").alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("start", "ids")))
    return encoded.groupBy("key").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))


def encode_texts(
    docs: DataFrame, rank_file: str, *, pattern: str = SPLIT_PATTERN, column: str = "ids",
    chunk_chars: int = 1 << 16, overlap_chars: int = 1 << 10,
) -> DataFrame:
    """Add a column with the token ids of each whole text.

    A null or empty text has no tokens. Texts of more than `chunk_chars` bytes are encoded
    in chunks, each distinct text once; chunks whose overlap holds no common boundary are
    encoded together with the one before. Other columns and repeated rows pass unchanged; a
    column that is already called `column` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts.to_pylist(), rank_file, pattern)

    docs, key = docs.drop(column), "_text_digest"
    is_long = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(column, encode("text"))
    long = docs.where(is_long).withColumn(key, F.sha2("text", 256))
    texts = long.groupBy(F.col(key).alias("key")).agg(F.first("text").alias("text"))
    ids = _encode_long(texts, rank_file, pattern, chunk_chars, overlap_chars)
    ids = ids.select(F.col("key").alias(key), F.col("ids").alias(column))
    return short.unionByName(long.join(ids, key).drop(key))


def decode_ids(docs: DataFrame, rank_file: str, *, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add a binary column with the joined bytes of each row's tokens; null ids give null."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_batch(lists, rank_file)

    return docs.withColumn(column, decode(ids))
