"""Words, runs of words and their hashes, for whole Arrow batches of texts at once.

A word is a maximal run of bytes that are not separators.  The default
separators are the ASCII blanks (space and \\x09-\\x0D), and A-Z count as a-z;
other letters keep their case.  All functions work on the UTF-8 bytes, so no
text is decoded and no loop runs per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that it has an inverse modulo 2**64
CHUNK = 1 << 21  # bytes hashed at a time: bounds the working memory, whatever the text's length

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[32, 9, 10, 11, 12, 13]] = True

# Everything in ASCII that is neither a letter nor a digit; bytes of other scripts are letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of a batch in order; ``counts`` has the number of words of each text."""

    hashes: np.ndarray
    counts: np.ndarray
    stems: list[np.ndarray]

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(n, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers at least."""
    return _powers(1 << max(16, (int(n) - 1).bit_length()))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (with the total at the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(sizes), 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words(column: pa.Array, separators: np.ndarray = BLANKS, stems: tuple[int, ...] = ()) -> Words:
    """Hash every word of every text, and its first bytes for each length in ``stems``."""
    data, offsets = utf8(column)
    n = len(data)
    apart = separators[data]
    first, last = ~apart, ~apart
    first[1:] &= apart[:-1]
    last[:-1] &= apart[1:]
    borders = offsets[(offsets > 0) & (offsets < n)]
    first[borders] = ~apart[borders]  # a word never runs on into the next text
    last[borders - 1] = ~apart[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes, heads = np.empty(len(starts), np.uint64), [np.empty(len(starts), np.uint64) for _ in stems]
    begin = 0
    while begin < len(starts):
        at = starts[begin]
        end = max(begin + 1, int(np.searchsorted(ends, at + CHUNK, side="right")))
        piece = LOWER[data[at : ends[end - 1]]]
        up, down = powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        s, e = starts[begin:end] - at, ends[begin:end] - at
        hashes[begin:end] = mix((sums[e] - sums[s]) * down[s])
        for head, length in zip(heads, stems):
            head[begin:end] = mix((sums[np.minimum(e, s + length)] - sums[s]) * down[s] + np.uint64(length))
        begin = end
    return Words(hashes, counts, heads)


def runs(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words; a text of fewer words gives one run, its whole sequence.

    Returns the hashes and the number of runs of each text.
    """
    total, counts = len(found.hashes), found.counts
    begins = np.cumsum(counts) - counts
    left = np.repeat(begins + counts, counts) - np.arange(total)
    sums, power = np.zeros(total, np.uint64), 1
    for k in range(min(n, total)):
        inside = left[: total - k] > k
        sums[: total - k] += np.where(inside, found.hashes[k:] * np.uint64(power), np.uint64(0))
        power = power * BASE % (1 << 64)
    whole = left >= n
    short = begins[(counts > 0) & (counts < n)]
    whole[short] = True
    sums[short] += left[short].astype(np.uint64)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(sums[whole]), made


def grouped(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The values of each text in turn."""
    ends = np.cumsum(counts)
    for end, count in zip(ends.tolist(), counts.tolist()):
        yield values[end - count : end]


class Lookup:
    """A set of hashes that finds its members in long arrays; most others cost one table read."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(np.asarray(keys, np.uint64))
        self.low = np.uint64((1 << max(10, min(24, 4 + int(len(self.keys)).bit_length()))) - 1)
        self.flags = np.zeros(int(self.low) + 1, dtype=bool)
        self.flags[self.keys & self.low] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of members, and their places in ``keys``."""
        if not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(self.flags[hashes & self.low])
        places = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[places] == hashes[at]
        return at[found], places[found]
