"""Find passages of benchmark items in documents, edited or paraphrased ones included.

Every run of three words of an item seeds the search, as an edited copy may keep any
of them.  Where a document has one, the item is aligned with the text around it by
Smith-Waterman alignment over words, so changed, missing and added words lower the
score but don't hide the passage.  The score is the alignment's share of the item's
best possible one.  Common phrases cost little: text that lacks too many of the item's
words to reach the least score is not aligned.

Documents never move: items go to the documents, in blocks of bounded size, and
each block reads all documents.  Words ignore punctuation and the case of A-Z.

Null and empty texts match nothing, nor do items of fewer than three words.
Repeated items are reported for each id once, repeated documents for each row.
Other columns don't matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrates.llm.text import NOT_LETTERS, Lookup, runs, slices, words

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5
BLOCK_BYTES = 4_000_000  # of item texts sent to the tasks at once
LEAK_SCHEMA = "doc_id long, item_id long, score double, first_word int, last_word int"


class Item(NamedTuple):
    item_id: int
    words: np.ndarray
    seeds: np.ndarray


class Block(NamedTuple):
    """Items with their seeds; ``holders`` lists (item, position) for each key of ``seeds``."""

    items: list[Item]
    seeds: Lookup
    holders: list[list[tuple[int, int]]]


def _block(items: list[Item]) -> Block:
    lookup = Lookup(np.concatenate([item.seeds for item in items]) if items else np.empty(0))
    holders: list[list[tuple[int, int]]] = [[] for _ in lookup.keys]
    for number, item in enumerate(items):
        for position, place in zip(*lookup.find(item.seeds)):
            holders[place].append((number, int(position)))
    return Block(items, lookup, holders)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    block, held = [], 0
    for row in rows.toLocalIterator():
        found = words(pa.array([row.text]), NOT_LETTERS)
        if len(found.hashes) >= SEED_WORDS:
            block.append(Item(row.item_id, found.hashes, runs(found, SEED_WORDS)[0]))
            held += len(row.text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of two word sequences, and where in ``text`` it ends."""
    score, slope = np.zeros(len(text) + 1), GAP * np.arange(1, len(text) + 1)
    best, end = 0.0, 0
    for word in item:
        here = np.maximum(score[:-1] + np.where(text == word, MATCH, MISMATCH), score[1:] - GAP)
        here = np.maximum.accumulate(np.maximum(here, 0) + slope) - slope
        score[1:] = here
        top = int(here.argmax())
        if here[top] > best:
            best, end = float(here[top]), top + 1
    return best, end


def _align_at(item: np.ndarray, text: np.ndarray, low: int, high: int, min_score: float) -> tuple[float, int, int]:
    """Align near the diagonals ``low`` to ``high``: share of the best score, first and last word.

    The share is 0 where the words in common can't reach ``min_score``.
    """
    n = len(item)
    if low == high and low >= 0 and np.array_equal(text[low : low + n], item):
        return 1.0, low, low + n - 1
    begin, stop = max(0, low - n // 2), high + n + n // 2
    if np.isin(item, text[begin:stop]).sum() < min_score * n:
        return 0.0, begin, begin
    score, end = align(item, text[begin:stop])
    _, length = align(item[::-1], text[begin : begin + end][::-1])
    return score / (MATCH * n), begin + end - length, begin + end - 1


def _leaks(batch: pa.RecordBatch, block: Block, min_score: float) -> list[tuple[int, int, float, int, int]]:
    """(row, item id, score, first word, last word) of every item found in a row."""
    found = words(batch.column("text"), NOT_LETTERS)
    hashes, counts = runs(found, SEED_WORDS)
    at, places = block.seeds.find(hashes)
    run_ends, word_ends = np.cumsum(counts), np.cumsum(found.counts)
    near: dict[tuple[int, int], list[int]] = defaultdict(list)
    for row, position, place in zip(np.searchsorted(run_ends, at, side="right").tolist(), at.tolist(), places.tolist()):
        for number, offset in block.holders[place]:
            near[row, number].append(position - int(run_ends[row] - counts[row]) - offset)
    leaks = {}
    for (row, number), diagonals in near.items():
        item, text = block.items[number], found.hashes[word_ends[row] - found.counts[row] : word_ends[row]]
        diagonals = np.unique(diagonals)
        for part in np.split(diagonals, np.flatnonzero(np.diff(diagonals) > len(item.words)) + 1):
            score, first, last = _align_at(item.words, text, int(part[0]), int(part[-1]), min_score)
            if score >= min_score and score > leaks.get((row, item.item_id), (0,))[0]:
                leaks[row, item.item_id] = score, first, last
    return [(*key, *value) for key, value in leaks.items()]


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id``, ``item_id``, ``score`` and the words it spans."""

    def searched(block: Block):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows, *values = zip(*leaks) if (leaks := _leaks(batch, block, min_score)) else [()] * 5
                columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
                columns += [pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.float64(), pa.int32(), pa.int32()))]
                yield pa.record_batch(columns, names=["doc_id", "item_id", "score", "first_word", "last_word"])

        return search

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = documents.sparkSession.createDataFrame([], LEAK_SCHEMA)
    for items in _item_blocks(benchmark):
        found = found.unionByName(texts.mapInArrow(searched(_block(items)), LEAK_SCHEMA))
    return found


def drop_leaking(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""

    def filtered(block: Block):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[leak[0] for leak in _leaks(batch, block, min_score)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    left = documents
    for items in _item_blocks(benchmark):
        left = left.mapInArrow(filtered(_block(items)), documents.schema)
    return left
