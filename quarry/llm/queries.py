"""Each operator of this package applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_pairs, collocations, packing, quality_model, quality_rules, repeats, sentence_pieces, similar_sets, toxicity,
    vector_search, web_archives, whitening,
)
from quarry.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the trees' verdict for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.fit_quality_trees(docs, _table(spark, folder, "labels"))
    counts = [f"quality_rules.{name}" for name in (*quality_rules.COUNTS, "base_failed", "kept", "score")]
    return quality_rules.apply_quality_rules(docs, model).select("doc_id", *counts)


def _remainder(divisor: int) -> Column:
    """A fixed fold number of each document, from its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; rows of fold 2 of 4 are held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    model = quality_model.fit_quality_model(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality_model.score_quality(docs, model, column="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; rows of fold 0 of 5 are held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model, column="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(docs, ranks).select("doc_id", "ids")
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return packing.pack_documents(_table(spark, folder, "documents"), ranks)


def repeated_passages_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur again are cut."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.cut_repeats(docs).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"), "repeats.text"
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group by 90 per cent equal sets of three-word shingles."""
    return similar_sets.similar_documents(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k_products(vectors.where("vec_id % 100 = 0"), vectors)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and look up what revisits refer to."""
    path = scratch_path(spark, "archive")
    web_archives.write_archive(_table(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")
    read = web_archives.read_archive(spark, path).select(
        F.col("page").cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )
    stored = scratch_path(spark, "archive-index")
    read.write.parquet(stored)
    read = spark.read.parquet(stored)
    originals = read.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("own_bytes").alias("full_bytes"))
    return read.join(originals, "payload_digest", "left").select(
        "page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two to five words of each language."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def sentence_piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_pieces(docs, model).select("doc_id", "ids")
    return sentence_pieces.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest components, scaled to unit variance.

    A deviation beyond 64 bits is null; the operator itself gives it as a decimal.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model, error = whitening.fit_whitening(vectors)
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", "explained", F.lit(error).cast("double").alias("identity_error"),
    )
