"""Round trips, counts and held-out accuracy, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, licenses, packing, quality_model, quality_rules, toxicity, web_archives

ODD = [(None, None, None), (1, "", "x"), (2, " \n\t", None), (2, " \n\t", None), (3, "a" * 50_000, "y"), (4, "é Ü ß\n\n  end ", "z")]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def _labelled(spark):
    """Clean texts, shouted ones (quality 0) and texts with one invented rude word (toxic 1)."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(80)]
        if i % 5 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 4 == 0:
            words[rng.randrange(80)] = "zorkwit"
        rows.append((i, " ".join(words), int(i % 5 != 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4)


def test_quality_rules(spark, odd):
    rows = _labelled(spark)
    model = quality_rules.fit_quality_trees(rows, rows.where("doc_id < 300"))
    wrong = quality_rules.apply_quality_rules(rows, model).where("doc_id >= 300 and quality_rules.kept <> (quality = 1)").count()
    assert wrong <= 6
    judged = quality_rules.apply_quality_rules(odd, model)
    assert judged.count() == len(ODD) and judged.where("not quality_rules.base_failed").count() == 0


def test_document_counts():
    counts, _ = quality_rules.document_statistics("a b c\nx é#\na b c\n \n".encode())
    assert counts == [8, 9, 1, 1, 6]


def test_trees_keep_their_direction():
    import numpy as np

    x = np.random.default_rng(1).random((400, 1))
    y = (np.abs(x[:, 0] - 0.5) < 0.25).astype(float)
    scores = quality_rules.train_trees(x, y, [-1]).score(np.linspace(0, 1, 50)[:, None])
    assert (np.diff(scores) <= 1e-12).all()


@pytest.mark.parametrize(("fit", "score", "label"), [
    (quality_model.fit_quality_model, quality_model.score_quality, "quality"),
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"),
])
def test_text_models(spark, odd, fit, score, label):
    rows = _labelled(spark)
    model = fit(rows, rows.where("doc_id < 400"))
    tested = score(rows, model, column="_p").where("doc_id >= 400")
    assert tested.where((F.col("_p") >= 0.5).cast("int") != F.col(label)).count() <= 10
    scored = score(odd, model, column="_p")
    assert scored.where("_p between 0 and 1").count() == len(ODD)
    assert score(odd.limit(0), fit(rows, rows.limit(0)), column="_p").count() == 0


def test_toxicity_shuffles_training_texts_once(spark, monkeypatch, capsys):
    docs, frames = spark.createDataFrame([(i // 2, f"text {i}", i // 2 % 3 % 2) for i in range(60)], "doc_id long, text string, toxic int"), []
    monkeypatch.setattr(toxicity, "stored", lambda frame, name: frames.append(frame) or frame)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity.fit_toxicity(docs.where("doc_id != 7"), docs.where("doc_id % 5 != 0").select("doc_id", "toxic"), part_rows=10)
        capsys.readouterr()
        frames[0].explain("formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", capsys.readouterr().out)
        assert sum("data#" in columns for columns in moved) == 1
        got = sorted((r.data.decode(), r.label) for r in frames[0].collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == sorted((r.text, r.toxic) for r in docs.where("doc_id != 7 and doc_id % 5 != 0").collect())


def test_toxicity_learns_from_every_labelled_text(spark):
    """An invented rude word that only the last of many labelled texts have is learnt too."""
    texts = spark.range(8_000).withColumn("toxic", (F.col("id") % 2).cast("int")).orderBy(F.xxhash64("id")).toPandas()
    late = texts.groupby("toxic").cumcount() >= 3_400
    rude = np.where(late, "blarfen", "zorkwit")
    rng = random.Random(5)
    rows = [
        (int(i), " ".join([*rng.choices("abcdefgh", k=3), word if toxic else "plain", rng.choice("abcdefgh")]), int(toxic))
        for i, toxic, word in zip(texts["id"], texts["toxic"], rude, strict=True)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs), column="_p")
    assert scored.where((F.col("_p") >= 0.5).cast("int") != F.col("toxic")).count() <= 20


def test_byte_pairs_round_trip(spark):
    ranks = os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken"
    rng = random.Random(3)
    parts = ["ab", "  ", "\n", " ", "'s", "é", "1", "!?", " the", "x" * 40, "\n\n "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 50, 400]))) for _ in range(80)]
    docs = spark.createDataFrame([(t,) for t in [*texts, *texts[:3], None, "", " " * 500]], "text string")
    coded = byte_pairs.encode_texts(docs, ranks, chunk_chars=100, overlap_chars=30)
    rows = byte_pairs.decode_ids(coded, ranks).collect()
    encoding = byte_pairs.load_encoding(ranks)
    assert len(rows) == 86
    assert all(r.ids == encoding.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "") for r in rows)


def test_packed_sequences_are_gapless(spark, odd):
    rows = packing.pack_documents(odd, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken", size=16).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == filled.cumsum() - rows["length"]).all() and filled.sum().max() <= 16
    assert filled.ngroups <= -(-rows["length"].sum() // 16) + 1


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/ b\r\n", "x\r\n\r\n" * 3), (2, None, "same"), (5, "u", "same"), (7, "u", None), (8, "u", "é" * 5_000), (8, "u", "é" * 5_000)]
    web_archives.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch, date="2024-01-01T00:00:00Z", segment_bytes=700)
    read = web_archives.read_archive(spark, scratch).collect()
    rows = [(int(r.page), r.record_type, None if r.payload is None else bytes(r.payload).decode()) for r in read]
    wanted = [(i, "response", html or "") for i, _, html in pages if i != 2] + [(2, "revisit", None)]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
    names = {r.record_id: r for r in read}
    assert len(names) == len(pages)
    for r in read:
        assert r.payload_digest == web_archives.payload_digest((dict((i, html) for i, _, html in pages)[int(r.page)] or "").encode())
    revisit = next(r for r in read if r.record_type == "revisit")
    assert (revisit.refers_to, names[revisit.refers_to_record].record_type, names[revisit.refers_to_record].page) == ("5", "response", "5")


def test_license_scan(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published " \
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    words = " ".join(f"word{i}" for i in range(20))
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "plain"), ("a/b/y.txt", "one\nLicensed under the Apache License, Version 2.0."),
        ("z.txt", None), (None, "plain"), ("d/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("d/e/f", ""),
        ("a/own.txt", f"{words}\n(c) 2020 Somebody. All rights reserved."), ("g3", gpl.format(3)), ("g2", gpl.format(2)),
        ("s", f"# SPDX-License-Identifier: MIT\n{words}"), ("p", f"{words} Released under the MIT License. {words}"),
        ("m", "Copyright 2020\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")"),
        ("a/v/LICENSE", "Proprietary software"), ("a/v/w/a.c", "int x;"), ("/abs", "x"), ("w", "a license to drive under the bridge"),
    ] + [(f"plain/{i}", words) for i in range(60)]
    docs = spark.createDataFrame([(*f, "old", 1) for f in files], "path string, text string, license string, folder int")
    found = licenses.scan_licenses(docs)
    assert found.columns == ["path", "text", "folder", "license", "license_score", "license_origin"]
    rows = found.collect()
    assert len(rows) == len(files)
    assert {r.path: (r.license, r.license_origin) for r in rows if not (r.path or "").startswith("plain/")} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.txt": ("MIT", "directory"), "a/b/y.txt": ("Apache-2.0", "notice"), "z.txt": (None, "none"),
        None: (None, "none"), "d/COPYING": ("GPL-3.0", "notice"), "d/e/f": ("GPL-3.0", "directory"),
        "a/own.txt": ("LicenseRef-reserved", "notice"), "g3": ("GPL-3.0", "notice"), "g2": ("GPL-2.0", "notice"), "s": ("MIT", "notice"),
        "p": ("MIT", "notice"), "m": ("MIT", "notice"), "a/v/LICENSE": (None, "directory"), "a/v/w/a.c": (None, "directory"),
        "/abs": (None, "none"), "w": (None, "none"),
    }
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_every_piece_goes_where_it_fits_best():
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.geometric(0.02, 3_000), 100)
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(100 - length)
    plan = packing.plan_sequences(Counter(lengths.tolist()), 100)
    filled = Counter()
    for length, runs in plan.runs.items():
        ends = [before for before, *_ in runs[1:]] + [plan.placed[length]]
        for (before, first, times, _), end in zip(runs, ends, strict=True):
            filled.update({first + i: times * length for i in range((end - before) // times)})
    assert sorted(100 - n for n in filled.values()) == sorted(rooms)
