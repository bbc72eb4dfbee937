"""Licence scan: name the licence of every file from its own notice or its directory's.

Runs of words anywhere in a text are compared with templates by the cosine of their TF-IDF
vectors. Runs begin at words that templates use, so any wording that shares enough of them is
found. A file without a notice takes what the licence file in the nearest directory above it
says. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored

#: Notices by SPDX identifier: short forms, standard headers and the telling sentences of full texts.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "BSD-3-Clause": [
        "Redistribution permitted under the BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0, Creative Commons Attribution",
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial",
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
    "LicenseRef-reserved": ["All rights reserved"],
}
#: Too common to point at a notice.
COMMON = "a all and any as at by either for free in is it may not of or the this to under use used with you".split()
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)"


def default_templates(spark: SparkSession) -> DataFrame:
    """The notices of every licence, and a line with its SPDX identifier."""
    rows = [(name, notice) for name, notices in TEMPLATES.items() for notice in [*notices, f"SPDX-License-Identifier: {name}"]]
    return spark.createDataFrame(rows, "license string, notice string")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.+(?=\P{N}|$)"), lambda word: word != "")


def match_notices(files: DataFrame, templates: DataFrame, *, threshold: float = 0.65) -> DataFrame:
    """The most similar template of each path with a notice: path, license, score.

    `templates` (license, notice) must be a small table: its terms travel with the query. A term
    weighs by the texts that it stands in; words that no template has weigh like an average
    one. Ties go to the smaller licence name.
    """
    known = [(row["license"], row["terms"]) for row in templates.select("license", _terms(F.col("notice")).alias("terms")).collect()]
    vocabulary = sorted({term for _, terms in known for term in terms})
    telling = F.array(*[F.lit(t) for t in vocabulary if t not in COMMON]).cast("array<string>")
    lengths = F.array(*[F.lit(n) for n in sorted({-(-len(terms) // 3) * 3 for _, terms in known})]).cast("array<int>")

    texts = files.where("path is not null and text is not null").select("path", _terms(F.col("text")).alias("terms"))
    shared = F.array_intersect("terms", F.array(*[F.lit(t) for t in vocabulary]).cast("array<string>"))
    counts = texts.select(F.explode(shared).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    total = texts.agg(F.count("*").alias("total"))
    terms = files.sparkSession.createDataFrame([(t,) for t in vocabulary], "term string")
    weights = terms.join(counts, "term", "left").crossJoin(total).select(
        "term", (F.log((F.col("total") + 2) / (F.coalesce("texts", F.lit(0)) + 1)) + 0.5).alias("weight"))
    weights = {row["term"]: row["weight"] for row in weights.collect()}
    average = sum(weights.values()) / max(len(weights), 1)
    weight_of = F.create_map(*[x for term, weight in weights.items() for x in (F.lit(term), F.lit(weight))])

    # Every run that begins at a telling word and has another one, at the length of each template.
    starts = F.filter(F.sequence(F.lit(1), F.size("terms")), lambda i: F.array_contains(telling, F.element_at("terms", i)))
    speaking = texts.where(F.size(F.array_intersect("terms", telling)) > 1).select("path", "terms", F.explode(starts).alias("start"))
    runs = speaking.select("path", F.explode(F.transform(lengths, lambda n: F.slice("terms", F.col("start"), n))).alias("run"))
    runs = stored(runs.where(F.size(F.array_intersect("run", telling)) > 1).distinct(), "notice-runs")
    vectors = runs.select("run").distinct().select("run", F.explode("run").alias("term")).groupBy("run", "term").agg(F.count("*").alias("tf"))
    weight = F.col("tf") * F.coalesce(F.try_element_at(weight_of, F.col("term")), F.lit(average))
    vectors = vectors.select("run", "term", weight.alias("w"))

    rows = []
    for number, (name, terms) in enumerate(known):
        own = {t: terms.count(t) * weights[t] for t in terms}
        norm = sum(w * w for w in own.values()) ** 0.5
        rows += [(number, name, t, w / norm) for t, w in own.items()]
    lines = files.sparkSession.createDataFrame(rows, "number int, license string, term string, v double")
    norms = vectors.groupBy("run").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    scores = vectors.join(lines, "term").groupBy("run", "number", "license").agg(F.sum(F.col("w") * F.col("v")).alias("product")).join(norms, "run")
    score = F.round(F.col("product") / F.col("norm"), 9)
    best = scores.where(score >= threshold).groupBy("run").agg(F.min(F.struct((-score).alias("s"), "license")).alias("best"))
    best = runs.join(best, "run").groupBy("path").agg(F.min("best").alias("best"))
    return best.select("path", "best.license", (-F.col("best.s")).alias("score"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, *, threshold: float = 0.65) -> DataFrame:
    """Add license, license_score and license_origin to `files` (columns path and text).

    license_origin is `notice` for a file's own notice, `directory` when the licence file in
    the nearest directory decides, and `none` otherwise. A licence file that matches no
    template leaves the files below it without a licence. Null texts have no notice; a null path
    has and inherits nothing. Rows that repeat a path share its best notice. Columns that
    already have one of the added names are replaced.
    """
    templates = templates if templates is not None else default_templates(files.sparkSession)
    best = match_notices(files, templates, threshold=threshold).select("path", F.struct("license", "score").alias("own"))

    path = F.col("row.path")
    folder = F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    named = files.select(F.struct("*").alias("row")).where(F.regexp_extract(path, "([^/]*)$", 1).rlike(LICENCE_FILE))
    directories = named.select(path.alias("path"), folder.alias("above")).distinct().join(best, "path", "left")
    directories = directories.groupBy("above").agg(F.max_by("own", "own.score").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    rows = files.select(F.struct("*").alias("row"), F.col("path").alias("path")).withColumn("folder", folder)
    inherited = (
        rows.where("path is not null").select("folder").distinct().select("folder", F.inline(above)).join(directories, "above")
        .groupBy("folder").agg(F.max_by(F.struct("given"), "depth").alias("nearest"))
    )
    joined = rows.join(best, "path", "left").join(inherited, "folder", "left")
    source = F.coalesce("own", "nearest.given")
    origin = F.when(F.col("own").isNotNull(), "notice").when(F.col("path").isNotNull() & F.col("nearest").isNotNull(), "directory").otherwise("none")
    added = ["license", "license_score", "license_origin"]
    others = [F.col("row")[c].alias(c) for c in files.columns if c not in added]
    return joined.select(*others, source["license"].alias("license"), source["score"].alias("license_score"), origin.alias("license_origin"))
