"""Phrase mining against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import collocations


def _mine(rows, longest, minimum, keep):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    out = []
    for lang, found in counts.items():
        usual = {p: a for p, a in found.items() if a >= minimum and len(p) > 1}
        inside = Counter()
        for p, a in usual.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        n, scored = totals[lang], []
        for p, a in usual.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "keep", "options"), [(5, 2000, {}), (5, 7, {"crowd": 30}), (3, 2000, {"crowd": 0})])
def test_mine_collocations(spark, monkeypatch, longest, keep, options):
    monkeypatch.setattr(collocations, "_PART_BYTES", 300)
    monkeypatch.setattr(collocations, "_PART_ROWS", 50)
    rng = random.Random(longest)
    words = ["the", "The", "of", "New", "york", "city", "é", "É", "ab c", "x", "y\x00", "z-z"]
    phrases = ["new York city hall is", "a b a b a b", "of the"]
    rows = [(None, "en"), ("", "en"), (" ,, ", None), ("one", "fr")]
    for _ in range(150):
        parts = [rng.choice([rng.choice(words), rng.choice(words), rng.choice(phrases)]) for _ in range(rng.randrange(40))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ";"]) for p in parts), rng.choice(["en", "en", "en", "de", None, "und"])))
    rows += rows[5:9]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, phrase int").repartition(3)
    found = collocations.mine_collocations(docs, longest=longest, minimum=8, keep=keep, **options)
    assert sorted(tuple(row) for row in found.collect()) == _mine(rows, longest, 8, keep)


def test_nothing_to_mine(spark):
    docs = spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")
    assert collocations.mine_collocations(docs).collect() == []
    assert collocations.mine_collocations(docs.limit(0)).collect() == []
