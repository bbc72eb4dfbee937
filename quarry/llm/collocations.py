"""Phrase mining: runs of words that stand together more often than their parts suggest.

Every place in a text where a frequent pair of words begins is the start of a suffix. Suffixes
go to the task that their leading pair of words names. There a multikey quicksort parts them
in three by one word after the other: the weight of the equal part is the phrase's count, and
parts that are too light are dropped unsorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import words as W
from quarry.llm.graphs import filter_of, holds
from quarry.session import stored

#: Phrases never reach across one of these bytes.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[list(BREAKS)] = True
_IN_WORD = ~_IS_BREAK
_IN_WORD[list(b" \t")] = False
_PART_BYTES = 2_000_000
_PART_ROWS = 300_000


class Tokens:
    """The words of some texts in one language, with each distinct word numbered."""

    def __init__(self, text: bytes, lang: str) -> None:
        data = W.as_bytes(text.lower())
        starts, ends = W.split_words(data, _IN_WORD)
        self.sizes = ends - starts
        letters = data[_IN_WORD[data]]
        offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        plain = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        coded = plain.dictionary_encode()
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.words = coded.dictionary
        # Whether each word and the next belong to the same piece, and a number for the two.
        piece = np.searchsorted(np.flatnonzero(_IS_BREAK[data]), starts)
        self.joined = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        spelling = W.as_bytes(b"".join(self.words.to_pylist()))
        ends = np.cumsum(pc.binary_length(self.words).to_numpy(zero_copy_only=False).astype(np.int64))
        hashes = W.span_hashes(W.prefix_hashes(spelling), np.append(0, ends)[:-1], ends) + W.prefix_hashes(W.as_bytes(lang.encode()))[-1]
        self.pairs = W.mix(W.mix(hashes[self.codes]) + hashes[np.append(self.codes[1:], self.codes[:1])]).view(np.int64)
        self.letters, self.offsets = letters, offsets

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        return self.words, np.bincount(self.codes, minlength=len(self.words))

    def phrases(self, frequent: np.ndarray, longest: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Distinct suffixes of frequent pairs, their counts and the numbers of their first pairs."""
        good = self.joined & holds(frequent, self.pairs)
        starts = np.flatnonzero(good)
        reach, going = np.full(len(starts), 2), np.ones(len(starts), dtype=bool)
        padded = np.append(good, np.zeros(longest, dtype=bool))
        for step in range(1, longest - 1):
            going &= padded[starts + step]
            reach += going
        # Number equal suffixes by adding one word after the other.
        number, codes = self.codes[starts], np.append(self.codes, np.zeros(longest, np.int64))
        for step in range(1, longest):
            word = np.where(step < reach, codes[starts + step] + 1, 0)
            number = np.unique(number * (len(self.words) + 1) + word, return_inverse=True)[1]
        _, first, counts = np.unique(number, return_index=True, return_counts=True)
        at, upto = starts[first], starts[first] + reach[first]
        spaced = np.full(len(self.letters) + len(self.sizes), 32, np.uint8)
        spaced[np.arange(len(self.letters)) + np.repeat(np.arange(len(self.sizes)), self.sizes)] = self.letters
        text, offsets = spaced.tobytes(), self.offsets + np.arange(len(self.offsets))
        return [text[a : b - 1] for a, b in zip(offsets[at].tolist(), offsets[upto].tolist(), strict=True)], counts, self.pairs[at]


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut only where a piece ends."""
    start = 0
    while len(text) - start > _PART_BYTES:
        end = max(text.rfind(mark, start, start + _PART_BYTES) for mark in map(bytes, zip(BREAKS, strict=True)))
        if end < start:
            later = [text.find(mark, start + _PART_BYTES) for mark in map(bytes, zip(BREAKS, strict=True))]
            end = min((at for at in later if at >= 0), default=len(text))
        yield text[start : end + 1]
        start = end + 1
    yield text[start:]


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Tokens]]:
    """The words of all texts, language by language, in parts of bounded size."""
    for batch in batches:
        rows = sorted(zip(batch.column("lang").to_pylist(), range(len(batch)), strict=True))
        for lang, group in groupby(rows, key=lambda row: row[0]):
            held, size = [], 0
            for _, i in group:
                for part in _parts(batch.column("data")[i].as_py()):
                    if held and size + len(part) > _PART_BYTES:
                        yield lang, Tokens(b"\n".join(held), lang)
                        held, size = [], 0
                    held.append(part)
                    size += len(part)
            yield lang, Tokens(b"\n".join(held), lang)


def sorted_counts(phrases: pa.Array, langs: pa.Array, weights: np.ndarray, minimum: int) -> Iterator[tuple[str, str, int]]:
    """Language, text and count of every phrase of at least `minimum` occurrences.

    `phrases` are suffixes, words separated by spaces. Every prefix of two words or more is a
    phrase. A multikey quicksort parts pointers to the suffixes by one word after the other.
    """
    split = pc.split_pattern(phrases, " ")
    words = split.values.dictionary_encode()
    # A language counts as the word before the first.
    codes, offsets = words.indices.to_numpy(), split.offsets.to_numpy()
    names = langs.dictionary_encode()
    heads = names.indices.to_numpy()
    waiting = [(np.arange(len(phrases)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if weights[rows].sum() < minimum:
            continue
        if depth:
            at = offsets[rows] + depth - 1
            word = np.where(at < offsets[rows + 1], codes[np.minimum(at, len(codes) - 1)], -1)
        else:
            word = heads[rows]
        pivot = word[len(word) // 2]
        equal = rows[word == pivot]
        waiting += [(rows[word < pivot], depth), (rows[word > pivot], depth)]
        if pivot >= 0:
            waiting.append((equal, depth + 1))
            count = int(weights[equal].sum())
            if depth >= 2 and count >= minimum:
                yield langs[int(equal[0])].as_py(), " ".join(split[int(equal[0])].as_py()[:depth]), count


def count_phrases(docs: DataFrame, *, longest: int = 5, minimum: int = 100, crowd: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Counts of frequent phrases, and of all words per language.

    The first table has lang, phrase and n for every phrase of one to `longest` words that
    occurs `minimum` times, the second lang and total. Texts with the same leading pair meet
    in one task, unless that pair occurs over `crowd` times (by default a thousandth of all
    words): such suffixes are dealt out by all their words, and partial counts are added up.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("data")).where("data is not null")

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in read_tokens(batches):
            words, counts = tokens.counts()
            keys, pairs = np.unique(tokens.pairs[tokens.joined], return_counts=True)
            # The empty word stands for all words of the language.
            names = pa.concat_arrays([words.cast(pa.string()), pa.array([""]), pa.array([""]).take(pa.array(np.zeros(len(keys), np.int64)))])
            own = np.arange(len(names)) <= len(words)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(np.where(own, lang, "")), "phrase": names,
                "key": pa.array(np.append(np.zeros(len(words) + 1, np.int64), keys), mask=own),
                "n": np.concatenate([counts, [counts.sum()], pairs]),
            })

    seen = texts.mapInArrow(leading, "lang string, phrase string, key long, n long")
    seen = seen.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
    seen = stored(seen.where((F.col("n") >= minimum) | ((F.col("phrase") == "") & F.col("key").isNull())), "leading-words")
    totals = seen.where("key is null and phrase = ''").select("lang", F.col("n").alias("total"))
    pairs = seen.where("key is not null").select("key", "n")
    size, words = pairs.count(), totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    # 16 bits for each frequent pair, up to 32 MB in all; a fuller filter only lets more through.
    frequent = filter_of(pairs, 1 << min(max((16 * size).bit_length(), 20), 28))
    crowd = max(words // 1000, 10_000) if crowd is None else crowd
    crowded = np.sort(np.array([row[0] for row in pairs.where(F.col("n") > crowd).select("key").collect()], dtype=np.int64))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Suffixes that a task meets again are shipped once, as long as they fit in memory.
        held: dict[tuple[str, bytes], int] = {}
        routes: dict[tuple[str, bytes], int] = {}

        def shipped() -> pa.RecordBatch:
            route = np.fromiter(map(routes.__getitem__, held), np.int64, len(held))
            spread = np.isin(route, crowded)
            route[spread] = [zlib.crc32(phrase) for (_, phrase), own in zip(held, spread.tolist(), strict=True) if own]
            return pa.RecordBatch.from_pydict({
                "route": route, "spread": spread, "lang": pa.array([lang for lang, _ in held], pa.string()),
                "phrase": pa.array([phrase for _, phrase in held], pa.binary()).cast(pa.string()), "n": np.fromiter(held.values(), np.int64, len(held)),
            })

        for lang, tokens in read_tokens(batches):
            for phrase, n, route in zip(*(x if isinstance(x, list) else x.tolist() for x in tokens.phrases(frequent, longest)), strict=True):
                key = (lang, phrase)
                held[key] = held.get(key, 0) + n
                routes[key] = route
            if len(held) > _PART_ROWS:
                yield shipped()
                held, routes = {}, {}
        yield shipped()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            for spread in (False, True):
                part = rows.filter(pc.equal(rows["spread"], spread)).combine_chunks()
                if len(part):
                    columns = [part[c].combine_chunks() for c in ("phrase", "lang")]
                    found = list(sorted_counts(*columns, part["n"].to_numpy(), 1 if spread else minimum))
                    if found:
                        lang, phrase, n = zip(*found, strict=True)
                        yield pa.RecordBatch.from_pydict({"lang": pa.array(lang), "phrase": pa.array(phrase), "n": pa.array(n, pa.int64())})

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > _PART_ROWS:
                rows = pa.Table.from_batches(held)
                route = rows["route"].to_numpy()
                cut = int(np.searchsorted(route, route[-1]))
                if cut:
                    yield from solved(rows[:cut])
                    held = rows[cut:].to_batches()
        if held:
            yield from solved(pa.Table.from_batches(held))

    met = texts.mapInArrow(suffixes, "route long, spread boolean, lang string, phrase string, n long")
    met = met.repartition("route").sortWithinPartitions("route").mapInArrow(count, "lang string, phrase string, n long")
    phrases = met.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= minimum)
    single = seen.where("key is null and phrase != ''").select("lang", "phrase", "n")
    return stored(phrases.unionByName(single), "phrases"), totals


def _runs(words: Column, shortest: int) -> Column:
    """All shorter runs of neighbouring words, as texts."""
    size = F.size(words)
    spans = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda start: F.transform(
        F.sequence(F.lit(shortest), F.greatest(size - 1, F.lit(shortest))), lambda length: F.struct(start.alias("start"), length.alias("length")))))
    inside = F.filter(spans, lambda s: (s["start"] + s["length"] - 1 <= size) & (s["length"] < size))
    return F.transform(inside, lambda s: F.array_join(F.slice(words, s["start"], s["length"]), " "))


def mine_collocations(docs: DataFrame, *, longest: int = 5, minimum: int = 100, keep: int = 2000, **options: int) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    A phrase of `a` occurrences that is cut in two parts of l and r occurrences, among n words
    in all, scores 1000 * a * n / (l * r), rounded down; its weakest cut counts, the first of
    equal ones. A phrase that never occurs outside a longer frequent one is left out. Ties go
    to the more frequent phrase, then to the smaller text. Null texts have no words, a null
    `lang` counts as `und`, repeated rows count each time and other columns don't matter.
    """
    counts, totals = count_phrases(docs, longest=longest, minimum=minimum, **options)
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1)
    longer = phrases.where(F.size(words) > 2).select("lang", F.explode(F.array_distinct(_runs(words, 2))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where("inside is null or inside < n").select("lang", "phrase", F.col("n").alias("a"))
    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"),
    )
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    joined = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals.withColumnRenamed("total", "n"), "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000) * wide["a"] * wide["n"], wide["l"] * wide["r"])
    best = joined.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", place).where(F.col("rank") <= keep)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
