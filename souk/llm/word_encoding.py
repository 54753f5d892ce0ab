"""Tokenizes texts by their distinct words.

Neither tokenizer used here joins a word and the blank after it, so a text's ids are those of its
units in a row: blanks and the word that follows them. Most units are repeats, whose ids are copied.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A blank at the start or after other white space: such texts are cut with more care.
LOOSE_BLANK = r"(^|[\s\v\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]) "
UNIT_START = re.compile(r"(?<=\S)(?= )")
#: Units whose ids a worker remembers, which takes about 100 MB.
REMEMBERED = 400_000


class WordEncoder:
    """``encode`` takes units and returns all their ids in a row and the number of ids of each.

    ``blank`` is what the encoder must see in the place of the blank that parts a unit from the text before.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], blank: str, n_ids: int):
        self.encode, self.blank, self.n_ids = encode, blank, n_ids
        self.known: dict[str, int] = {}  # in the order of their places
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)  # units that came again

    def forget_rare(self) -> None:
        """Keeps only units that came again since this was last done."""
        counts = np.diff(self.starts)
        self.ids = self.ids[np.repeat(self.again, counts)]
        self.starts = np.concatenate(([0], np.cumsum(counts[self.again])))
        self.known = {u: i for i, u in enumerate(compress(self.known, self.again))}
        self.again = np.zeros(len(self.known), bool)

    def numbers(self, units: np.ndarray) -> np.ndarray:
        """The places of units in ``starts``."""
        places = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        unknown = places < 0
        self.again[places[~unknown]] = True
        if unknown.any():
            missing = units[unknown].tolist()
            new, first = list(dict.fromkeys(missing)), len(self.known)
            ids, counts = self.encode(new)
            self.known.update(zip(new, range(first, first + len(new))))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
            self.ids = np.concatenate((self.ids, ids.astype(np.uint32, copy=False)))
            self.again = np.concatenate((self.again, np.zeros(len(new), bool)))
            places[unknown] = np.fromiter(map(self.known.__getitem__, missing), np.int64, len(missing))
        return places

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's begin, and the end. Null is empty."""
        if len(self.known) > REMEMBERED:
            self.forget_rare()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        loose = pc.match_substring_regex(texts, LOOSE_BLANK)
        parts = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        offsets = parts.offsets.to_numpy()
        units = self.numbers(self.blank + distinct)[words.indices.to_numpy()]
        first = offsets[:-1]
        units[first] = self.numbers(distinct[words.indices.to_numpy()[first]])
        counts = np.diff(offsets)
        if pc.any(loose).as_py():
            cut = {}
            for i in np.flatnonzero(loose.to_numpy(zero_copy_only=False)):
                own = UNIT_START.split(texts[i].as_py())
                cut[i] = self.numbers(np.array([own[0], *(self.blank + u[1:] for u in own[1:])], object))
            units = np.concatenate([cut.get(i, units[offsets[i]:offsets[i + 1]]) for i in range(len(texts))])
            counts = np.array([len(cut[i]) if i in cut else n for i, n in enumerate(counts)])
        begin = np.concatenate(([0], np.cumsum(counts)))
        n_ids = self.starts[units + 1] - self.starts[units]
        n_ids[begin[:-1][pc.equal(texts, "").to_numpy(zero_copy_only=False)]] = 0
        ends = np.concatenate(([0], np.cumsum(n_ids)))
        ids = self.ids[np.repeat(self.starts[units] - ends[:-1], n_ids) + np.arange(ends[-1])]
        return ids, ends[begin]


def slices(texts: pa.Array, most_bytes: int = 2_000_000) -> list[pa.Array]:
    """Consecutive parts of about this many bytes, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // most_bytes)) + 1 if len(ends) else []
    edges = [0, *map(int, cuts), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]
