"""Vectorised word splitting and hashing over the UTF-8 bytes of one text.

Words are split at ASCII bytes only, so a byte table gives the same words as the
equivalent regular expression over characters. Hashes are 64 bits wide, the same in
every process, and depend on nothing but the word's bytes.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\x0b\x0c\r"

#: True for the bytes of words that are split at ASCII white space only.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[list(_SPACES)] = False

#: True for ASCII letters and digits and for every byte of a non-ASCII character.
LETTER_BYTES = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    LETTER_BYTES[_low:_high] = True

#: 1 for letters and digits, 2 for other visible ASCII, 0 for white space.
TOKEN_CLASSES = np.where(LETTER_BYTES, 1, 2 * WORD_BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking number per byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: The same with A-Z valued as a-z.
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]), 1 << 14)
        factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
        factors[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(factors, axis=1))
    return _powers


def as_bytes(text: bytes | None) -> np.ndarray:
    """A text's bytes as an array; a null text is an empty one."""
    return np.frombuffer(text or b"", dtype=np.uint8)


def split_words(data: np.ndarray, classes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes of one class; class 0 splits."""
    padded = np.zeros(len(data) + 2, dtype=classes.dtype)
    padded[1:-1] = classes[data]
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    starts, ends = edges[:-1], edges[1:]
    keep = padded[starts + 1] != 0
    return starts[keep], ends[keep]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_tables(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), equal for equal bytes wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * _power_tables(len(prefixes))[1][starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every run of `size` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + count])
    return out
