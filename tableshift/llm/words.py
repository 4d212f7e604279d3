"""Words of a text and their hashes, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. All those are single bytes in UTF-8, so words are found on the encoded bytes.
"""

from __future__ import annotations

import numpy as np

# The same words as a regular expression of Spark SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Long texts are hashed in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


_BASE = 0xD1342543DE82EF95
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest piece seen."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(pow(_BASE, -1, 1 << 64), 1 << 12)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up[:n], cls.down[:n]


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which :func:`range_hash` takes the hash of any stretch of the bytes."""
    up, _ = _Powers.upto(max(len(data), 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * up[:len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end) of the bytes behind ``sums``."""
    _, down = _Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _blank(data), [True]])))
    return edges[::2], edges[1::2]


def word_runs(text: str, runs: list[tuple[int, int]]) -> list[str]:
    """The stretches [first, end) of the words of a text, with what stands between the words.

    A stretch of all words is the text as it is. The words are found once for all stretches.
    """
    data = text.encode()
    starts, ends = word_spans(np.frombuffer(data, np.uint8))
    return [text if b - a == len(starts) else data[starts[a]:ends[b - 1]].decode() for a, b in runs]


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word in order; ``fold_case`` takes A-Z as a-z."""
    data, found, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and not _blank(data[end:end + 1])[0]:  # never cut a word
            ahead = np.flatnonzero(_blank(data[end:end + PIECE_BYTES]))
            end = end + int(ahead[0]) if len(ahead) else min(end + PIECE_BYTES, len(data))
        piece = data[at:end]
        starts, ends = word_spans(piece)
        found.append(range_hash(prefix_sums(piece, fold_case), starts, ends))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * _STEP + words[k:k + n])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on short arrays several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def sequence_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hash` takes the hash of any stretch of 64-bit values."""
    up, _ = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums
