"""SentencePiece encoding and decoding of texts by merge-type (BPE) vocabularies.

Neighbouring symbols wait on an agenda in the order of the score that their union has in the
vocabulary. The best pair is merged first, the leftmost of equal ones, and its new neighbours
join the agenda. Where no piece of the vocabulary goes on past the end of a word, words are
merged one by one and the ids of frequent words are kept. The ids of each word that a process
merges are compared with those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the library writes a space.
SPACE = "▁"
#: Words whose ids a process keeps, and the longest ones that are merged side by side.
_KEPT_WORDS = 600_000
_SHORT = 32
_PART_CHARS = 3_000_000
_NEVER = np.iinfo(np.int32).max


class PieceModel:
    """The merge rules of one model file, beside the library's own processor."""

    def __init__(self, model_file: str) -> None:
        library = self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        in_bytes = [i for i in ids if library.is_byte(i)]
        if len(in_bytes) != 256:
            raise ValueError(f"{model_file} has no piece for every byte")
        self.byte_ids = np.array(sorted(in_bytes, key=library.id_to_piece), dtype=np.int32)
        text_ids = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.pieces = {library.id_to_piece(i): i for i in text_ids}
        # Equal scores share a place in the order.
        scores = np.array([library.get_score(i) for i in ids])
        self.places = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        if any("\n" in piece for piece in self.pieces) or not library.normalize("x\nx").endswith("x\nx"):
            raise ValueError(f"{model_file} doesn't keep lines apart")
        crosses_words = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.words = re.compile("\n|[^\n]+" if crosses_words else f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.known: dict[str, bytes] = {}

        # The pieces of one character, and what each pair of pieces makes.
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        pairs = [
            (self.pieces[piece[:cut]] << 32 | self.pieces[piece[cut:]], i)
            for piece, i in self.pieces.items() for cut in range(1, len(piece))
            if piece[:cut] in self.pieces and piece[cut:] in self.pieces
        ]
        self.pairs = pd.Index(np.array([pair for pair, _ in pairs], dtype=np.int64))
        self.unions = np.array([i for _, i in pairs] + [-1], dtype=np.int32)

    def merge(self, word: str) -> bytes:
        """The 32-bit ids of one stretch of normalised text of any length and any characters."""
        symbols: list[str] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(word) and (union := self.pieces.get(symbols[left] + symbols[right])) is not None:
                heappush(agenda, (int(self.places[union]), left, right, len(symbols[left]) + len(symbols[right])))

        for left in range(len(word) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, size = heappop(agenda)
            # A pair is out of date once either side was merged with another neighbour.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != size:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[right] < len(word):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        left = (self.pieces.get(symbol, -1 - ord(symbol[0])) for symbol in symbols if symbol)
        return self.spelled(np.fromiter(left, np.int32))

    def spelled(self, symbols: np.ndarray) -> bytes:
        """Ids as bytes, with the characters that have no piece spelled in theirs."""
        parts = [s.tobytes() if s[0] >= 0 else self.byte_ids[list(chr(-1 - s[0]).encode())].tobytes() for s in symbols[:, None]]
        return b"".join(parts)

    def merge_side_by_side(self, words: list[str]) -> list[bytes]:
        """The 32-bit ids of words of one length.

        Each row is one word's agenda: the places of its neighbouring pairs from left to right.
        In each step every word merges its first best pair, until no word has one left.
        """
        size = len(words[0])
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        # Characters without a piece keep their code point, as a negative number, and never merge.
        symbols = np.where(self.characters[points] >= 0, self.characters[points], -1 - points).astype(np.int32).reshape(-1, size)
        out = [b""] * len(words)
        rows = np.arange(len(words))

        def unions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self.unions[self.pairs.get_indexer(left.ravel().astype(np.int64) << 32 | right.ravel())].reshape(left.shape)

        made = unions(symbols[:, :-1], symbols[:, 1:])
        agenda = np.where(made >= 0, self.places[made], _NEVER)
        while len(rows):
            at = np.arange(len(rows))
            best = agenda.argmin(axis=1) if agenda.shape[1] else np.zeros(len(rows), np.int64)
            open_ = agenda[at, best] < _NEVER if agenda.shape[1] else np.zeros(len(rows), bool)
            if not open_.all():
                done = symbols[~open_]
                plain, ids, width = (done >= 0).all(axis=1).tolist(), done.tobytes(), 4 * done.shape[1]
                for i, row in enumerate(rows[~open_].tolist()):
                    out[row] = ids[i * width : (i + 1) * width] if plain[i] else self.spelled(done[i])
                rows, symbols, agenda, made, best = (x[open_] for x in (rows, symbols, agenda, made, best))
                if not len(rows):
                    break
                at = np.arange(len(rows))
            symbols[at, best] = made[at, best]
            # Close the gap that the right-hand symbol and its pair leave.
            kept = np.arange(symbols.shape[1] - 1)
            symbols = np.where(kept <= best[:, None], symbols[:, :-1], symbols[:, 1:])
            later = kept[:-1] >= best[:, None]
            made, agenda = (np.where(later, x[:, 1:], x[:, :-1]) for x in (made, agenda))
            for left in (best - 1, best):
                row = np.flatnonzero((left >= 0) & (left < symbols.shape[1] - 1))
                left = left[row]
                made[row, left] = new = unions(symbols[row, left], symbols[row, left + 1])
                agenda[row, left] = np.where(new >= 0, self.places[new], _NEVER)
        return out

    def learn(self, words: set[str]) -> None:
        """Merge words not met before and check them with the library, a line for each."""
        if not words:
            return
        alike: dict[int, list[str]] = {}
        for word in words:
            alike.setdefault(len(word) if len(word) <= _SHORT else 0, []).append(word)
        found: dict[str, bytes] = {}
        for size, group in alike.items():
            found.update(zip(group, self.merge_side_by_side(group) if size else map(self.merge, group), strict=True))
        # The library may put a space before the first line. Short texts keep its own agenda small.
        line, items = self.byte_ids[10].tobytes(), list(found.items())
        for start in range(0, len(items), 500):
            part = items[start : start + 500]
            checked = self.library.encode("".join(f"\n{word}" for word, _ in part).replace(SPACE, " "))
            if not np.array(checked, dtype=np.int32).tobytes().endswith(line + line.join([ids for _, ids in part])):
                raise ValueError(f"merging gives other ids than the library for one of {len(part)} words, such as {part[0][0]!r}")
        self.known.update(found)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each whole text."""
        part = np.cumsum([len(text) for text in texts]) // _PART_CHARS
        for start, end in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)), len(texts)]):
            words = [self.words.findall(self.library.normalize(text)) for text in texts[start:end]]
            used = set(chain.from_iterable(words))
            missing = used.difference(self.known)
            if len(self.known) + len(missing) > _KEPT_WORDS:
                self.known = {word: self.known[word] for word in used - missing}
            self.learn(missing)
            for text in words:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.int32)


@cache
def load_model(model_file: str) -> PieceModel:
    """The rules of a model file, read once per process."""
    return PieceModel(model_file)


def encode_batch(texts: pa.Array, model_file: str) -> pa.Array:
    """Piece ids of each text as an Arrow list of 32-bit integers; a null text has none."""
    model = load_model(model_file)
    ids = list(model.encode([text.as_py() or "" for text in texts]))
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))


def encode_pieces(docs: DataFrame, model_file: str, *, column: str = "ids") -> DataFrame:
    """Add a column with the piece ids of each whole text, without begin and end marks.

    A null or empty text has no ids. Other columns and repeated rows pass unchanged; a column
    that is already called `column` is replaced. Should merging ever differ from the library,
    the job stops with an error that shows one of the words.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, model_file)

    return docs.withColumn(column, encode("text"))


def decode_pieces(docs: DataFrame, model_file: str, *, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add a column with the text that the library makes of each row's ids; null ids give null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        library = load_model(model_file).library
        return pa.array([library.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in lists], pa.string())

    return docs.withColumn(column, decode(ids))
