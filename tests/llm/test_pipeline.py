"""The corpus pipeline, stage by stage, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from quarry.session import stored


def _documents():
    """Clean texts, shouted ones, texts with an invented rude word, near copies and a shared passage."""
    rng = random.Random(8)

    def prose(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]

    passage = prose(70)
    rows, labels = [], []
    for i in range(500):
        kind = "shouted" if i % 5 == 0 else "rude" if i % 5 == 1 else "clean"
        words = prose(90)
        if kind == "shouted":
            words = [w.upper() + "!!" for w in words]
        if kind == "rude":
            words[rng.randrange(90)] = "zorkwit"
        rows.append([i, " ".join(words), kind])
        labels.append((i, int(kind != "shouted"), int(kind == "rude")))
    for i in (500, 501, 502):
        copied = rows[i - 498][1].split()
        copied[40] = "changed"
        rows.append([i, " ".join(copied), "copy"])
    for i in (503, 504):
        rows.append([i, " ".join([*prose(60), *passage, "é", *prose(60)]), "shares"])
    rows += [[505, None, "empty"], [506, "", "empty"], [None, " ".join(prose(90)), "clean"]]
    return [(i, text, kind, len(text or ""), 1) for i, text, kind in rows], labels


def test_every_stage(spark, tmp_path):
    rows, labels = _documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, n_chars long, toxicity int").repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kinds = [row[2] for row in rows]
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "kind", "n_chars", "toxicity"]
        left[name] = docs.toPandas()
    counts = {name: found["kind"].value_counts() for name, found in left.items()}
    assert counts["quality rules"].get("shouted", 0) + counts["quality rules"].get("empty", 0) <= 3
    assert counts["quality rules"]["clean"] >= kinds.count("clean") - 6
    assert counts["toxicity"].get("rude", 0) <= 5 and counts["toxicity"]["clean"] >= kinds.count("clean") - 12
    assert "copy" not in counts["n-gram Jaccard join"]
    assert counts["n-gram Jaccard join"]["clean"] == counts["toxicity"]["clean"]
    cut = left["suffix-array dedup"].set_index("doc_id")
    for i in (503, 504):
        assert len(cut.loc[i, "text"]) == cut.loc[i, "n_chars"] < len(rows[i][1]) - 400
    clean = cut[cut["kind"] == "clean"]
    assert (clean["text"].str.len() >= 530).all()

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).toPandas()
    assert set(packed["doc_id"].dropna()) == set(cut.index.dropna())
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert len(corpus_pipeline.run(spark, str(tmp_path)).toPandas()) == len(packed)
