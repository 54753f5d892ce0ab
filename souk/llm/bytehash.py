"""Hashes of all substrings of a byte buffer, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Texts are worked on in groups of about so many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, BASE), np.full(size, BASE_INVERSE)
    steps[0][0] = steps[1][0] = 1
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


class SubstringHashes:
    """``of(start, end)`` gives equal numbers for equal substrings, in constant time each."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(int(len(data)).bit_length(), GROUP_BYTES.bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def groups(texts: pa.Array | Sequence[str | None], most: int = 1000, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first, their UTF-8 bytes in one buffer, their starts and the end).

    A group holds at most ``most`` texts and ``size`` bytes, or one longer text. Null is empty. The bytes
    of an Arrow array are not copied.
    """
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
        end = min(max(end, first + 1), first + most, len(texts))
        yield first, data[starts[first]:starts[end]], starts[first:end + 1] - starts[first]
        first = end


def shingle_cells(data: np.ndarray, starts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``width`` words of each text; the n-th repetition of a run in a
    text has a hash of its own, so sets of hashes compare texts as bags of runs.

    Words stand between bytes up to the blank. A text with fewer words is one run; one without words has none.
    """
    word = data > 32
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    begin, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    hashes = SubstringHashes(data).of(begin, end)
    text = np.searchsorted(starts, begin, side="right") - 1
    n = np.bincount(text, minlength=len(starts) - 1)
    left = (np.cumsum(n)[text] - np.arange(len(text)))  # words from here to the text's end
    run = np.zeros(len(hashes), np.uint64)
    for j in range(width):
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[:len(hashes) - j] = hashes[j:]
        ahead[left <= j] = 0
        run = mix(run * BASE + ahead)
    whole = (left >= width) | (left == n[text])
    text, run = text[whole], run[whole]
    here = mix(run ^ (text.astype(np.uint64) * BASE))
    order = np.argsort(here)
    here, text, run = here[order], text[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = here[1:] != here[:-1]
    at = np.arange(len(run))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return text, mix(run + nth.astype(np.uint64) * BASE)
