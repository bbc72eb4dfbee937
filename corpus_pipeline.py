"""Prepare a text corpus for training: filter, remove copies and repeats, pack into sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import packing, quality_rules, repeats, similar_sets, toxicity
from quarry.session import scratch_path


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _unused(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column of the documents has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the trees trained on the labelled ones.

    Null and empty texts fail. Repeated rows are judged alike; any other columns may follow.
    """
    model = quality_rules.fit_quality_trees(docs, _labels(spark, sf_dir))
    verdict = _unused(docs, "verdict")
    return quality_rules.apply_quality_rules(docs, model, column=verdict).where(f"{verdict}.kept").drop(verdict)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold; null texts count as empty."""
    model = toxicity.fit_toxicity(docs, _labels(spark, sf_dir))
    score = _unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, column=score).where(f"{score} < 0.5").drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles.

    Null and empty texts are in no group, and equal rows count once.
    """
    return similar_sets.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that still occur in several places; n_chars follows the text.

    A cut can fall inside a character of several bytes; its remaining bytes go too. Null texts
    stay null.
    """
    name = _unused(docs, "repeats")
    cut = repeats.cut_repeats(docs, length=200, column=name)
    kind = dict(docs.dtypes).get("n_chars", "long")
    changed = {"text": F.when(F.col("text").isNotNull(), F.col(f"{name}.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast(kind)
    return cut.withColumns(changed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1024 tokens; null texts count as empty."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is stored and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
