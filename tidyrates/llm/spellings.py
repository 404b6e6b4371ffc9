"""Group rare spelling variants under the frequent words they differ from by one letter.

Two words are near if one inserted, deleted or replaced character turns one into the other.
A near pair agrees everywhere but in one piece of the words, so words are grouped by all that
lies outside a piece, once for each piece.  A crowded group is divided again by halves of its
piece, until the groups are small or the piece is one character, which bounds them by the
alphabet.  No word meets words that differ in more than its piece.

Within a group the pieces stand in sorted order.  Each is compared with the whole list by
edit distance, walking down the shared prefixes: the rows of the edit matrix, of which a band of
three cells suffices, are worked out once for all neighbours that share a prefix, and a range is
skipped once its prefix is more than one edit away.  Many groups walk at the same time.

A word's form is its most frequent near word, if that is at least ``RATIO`` times as frequent.
Forms of forms lead to a root; as frequencies grow tenfold each step, chains are short.

Words keep their own accents and case beyond A-Z.  Texts that are null or hold no words give
none.  Rows with the same id count as further occurrences.  Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.sources.sinks import materialize, run_dir

LETTER = r"[A-Za-z\u00C0-\u00FF]"
RATIO = 10
PIECES = 3
CROWDED = 500  # words compared with each other at most, unless their piece is one character
STEP = 20_000  # words taken from a task's groups at a time
NEAR = "word string, n_near long, near_n long, near_word string"


def frequent_words(documents: DataFrame, altered: Column | None = None, shortest: int = 7, least: int = 2) -> DataFrame:
    """Distinct words of the texts, with A-Z as a-z, and their number of occurrences ``n``, at least ``least``.

    ``altered`` may change each occurrence, from the columns ``doc_id`` and ``word``; it must not make it longer.
    """
    found = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{shortest},}}"), F.lit(0))).alias("word"))
    found = found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = found if altered is None else found.select(altered.alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _outside(words: DataFrame) -> DataFrame:
    """Add what lies before and after each word's piece.

    Cuts are those of a word of ``base`` characters.  A word one ``longer`` has its further
    character in the piece, so a word and any word it becomes by one edit share a row's key.
    """
    parts = {"before": "substring(word, 1, begin)", "after": "substring(word, end + longer + 1)"}
    return words.withColumns({name: F.expr(part) for name, part in parts.items()})


def _cut(words: DataFrame) -> DataFrame:
    """Each word with each of its pieces, as a word of its own length and as one longer than others."""
    cut = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")).withColumn("base", F.length("word") - F.col("longer"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"))
    return _outside(cut.selectExpr("word", "n", "longer", "base", *[f"int((piece + {k}) * base div {PIECES}) AS {name}" for k, name in enumerate(("begin", "end"))]))


def _halved(pieces: DataFrame) -> DataFrame:
    """Each piece as its two halves."""
    middle = "int((begin + end) div 2)"
    halves = pieces.select("word", "n", "longer", "base", F.expr(f"inline(array(struct(begin, {middle} AS end), struct({middle} AS begin, end)))"))
    return _outside(halves)


class _Lists:
    """Sorted lists of strings, one per group, and their shared prefixes."""

    def __init__(self, groups: np.ndarray, texts: list[str]):
        self.n = len(texts)
        self.sizes = np.fromiter(map(len, texts), np.int64, self.n)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.append(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), np.uint32(0)).astype(np.int64)
        self.groups = groups
        self.shared = np.zeros(self.n + 1, np.int64)  # with the string before; -1 where a group begins
        same = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        self.shared[[0, -1]] = self.shared[1:-1] = -1
        self.shared[same], depth = 0, 0
        while len(same):
            same = same[(self.sizes[same] > depth) & (self.sizes[same - 1] > depth)]
            same = same[self.letter(same, depth) == self.letter(same - 1, depth)]
            depth += 1
            self.shared[same] = depth

    def letter(self, at: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """Characters of strings; -1 beyond their ends."""
        inside = (place >= 0) & (place < self.sizes[at])
        return np.where(inside, self.letters[np.where(inside, self.begins[at] + place, 0)], -1)

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """All ordered pairs of strings of one group that are one edit apart."""
        starts = np.flatnonzero(self.shared < 0)  # where prefixes of the current length begin
        firsts = starts[:-1]
        per_group = np.diff(starts)
        query = np.arange(self.n)
        node = np.repeat(firsts, per_group)
        band = np.tile(np.array([9, 0, 1], np.int8), (self.n, 1))  # edits to the query's first depth-1, depth, depth+1 characters
        band[self.sizes == 0, 2] = 9
        pairs, depth = [], 0
        while len(query):
            ended = self.sizes[node] == depth  # the shortest string of a range is the prefix itself
            if ended.any():
                place = self.sizes[query] - depth + 1
                held = np.flatnonzero(ended & (place >= 0) & (place <= 2))
                held = held[band[held, place[held]] == 1]
                pairs.append((query[held], node[held]))
            below = np.flatnonzero(self.shared <= depth)
            low = np.searchsorted(below, node + ended)
            high = np.searchsorted(below, starts[np.searchsorted(starts, node, side="right")])
            parent = np.repeat(np.arange(len(node)), np.maximum(high - low, 0))
            child = below[low[parent] + np.arange(len(parent)) - np.searchsorted(parent, parent)]
            query, band, letter = query[parent], band[parent].astype(np.int16), self.letter(child, depth)
            new = np.empty_like(band)
            new[:, 0] = np.minimum(band[:, 0] + (self.letter(query, depth - 1) != letter), band[:, 1] + 1)
            new[:, 1] = np.minimum(np.minimum(band[:, 1] + (self.letter(query, depth) != letter), band[:, 2] + 1), new[:, 0] + 1)
            new[:, 2] = np.minimum(band[:, 2] + (self.letter(query, depth + 1) != letter), new[:, 1] + 1)
            new[self.sizes[query][:, None] < depth + np.arange(3)] = 9
            starts, depth = below, depth + 1
            ends = starts[np.searchsorted(starts, child, side="right")]
            alive = (new.min(axis=1) <= 1) & ((child != query) | (ends > child + 1))  # a range may hold the query alone
            query, node, band = query[alive], child[alive], np.minimum(new[alive], 9).astype(np.int8)
        return tuple(np.concatenate(x) if pairs else np.empty(0, np.int64) for x in (zip(*pairs) if pairs else ((), ())))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group: how many others are near, and the most frequent of them."""
    for batch in batches:
        ends, begin = np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False)), 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + STEP, side="right")))
            yield _compare_some(batch.slice(begin, end - begin))
            begin = end


def _compare_some(batch: pa.RecordBatch) -> pa.RecordBatch:
    lists = batch.column("words")
    groups = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    piece, longer, n = (lists.flatten().field(k) for k in range(3))
    longer, n = (x.to_numpy(zero_copy_only=False) for x in (longer, n))
    begins, ends, bases = (batch.column(k).to_numpy()[groups] for k in ("begin", "end", "base"))
    sorted_ = _Lists(groups, piece.to_pylist())
    one, other = sorted_.near()
    # Two longer words also meet as words of one length.  Pairs found by several pieces count where they first differ.
    from_, to = np.minimum(one, other), np.maximum(one, other)
    shared = _shared_prefixes(sorted_, from_, to)
    counted = (longer[one] + longer[other] < 2) & ((shared < (ends - begins)[one]) | (ends == bases)[one])
    one, other = one[counted], other[counted]
    used, place = np.unique(np.append(one, other), return_inverse=True)
    rows = pa.array(groups[used])
    parts = (batch.column("before").take(rows), piece.take(pa.array(used)), batch.column("after").take(rows))
    words = np.array(["".join(x) for x in zip(*(part.to_pylist() for part in parts))], object)
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    one, other, n = place[: len(one)], place[len(one) :], n[used]
    order = np.lexsort((rank[other], -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else np.empty(0, np.int64)
    best = other[first]
    columns = [pa.array(words[one[first]], pa.string()), pa.array(np.diff(np.append(first, len(one)))), pa.array(n[best]), pa.array(words[best], pa.string())]
    return pa.record_batch(columns, names=["word", "n_near", "near_n", "near_word"])


def _shared_prefixes(lists: _Lists, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of characters that each pair has in common from the start."""
    shared, left, depth = np.zeros(len(one), np.int64), np.arange(len(one)), 0
    while len(left):
        a = lists.letter(one[left], depth)
        left = left[(a >= 0) & (a == lists.letter(other[left], depth))]
        depth += 1
        shared[left] = depth
    return shared


def near_words(spark: SparkSession, words: DataFrame, work: str, crowded: int = CROWDED) -> DataFrame:
    """For each ``word`` with near words: their number ``n_near``, and the most frequent one (ties: the first in order).

    ``words`` has distinct words and their frequency ``n``.  Tables are written to the folder ``work``.
    """
    key, found, level, pieces = ["base", "begin", "end", "before", "after"], None, 0, _cut(words)
    piece = F.expr("substring(word, begin + 1, end - begin + longer)").alias("piece")
    members = F.array_sort(F.collect_list(F.struct(piece, "longer", "n"))).alias("words")
    while True:
        groups = pieces.groupBy(*key).agg(F.count(F.lit(1)).alias("members"), F.min("longer").alias("least")).where("members > 1 and least = 0")
        pieces = materialize(spark, pieces.join(groups.drop("least"), key), f"{work}/pieces-{level}")
        too_many = (F.col("members") > crowded) & (F.col("end") - F.col("begin") > 1)
        near = materialize(spark, pieces.where(~too_many).groupBy(*key).agg(members).mapInArrow(_compare, NEAR), f"{work}/near-{level}")
        found = near if found is None else found.unionByName(near)
        pieces, level = pieces.where(too_many), level + 1
        if pieces.isEmpty():
            break
        pieces = _halved(pieces)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near_word"))


def _roots(spark: SparkSession, forms: DataFrame, work: str) -> DataFrame:
    """Follow each ``word``'s ``form`` to the last, doubling the steps with each pass."""
    roots, level = forms.select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{work}/roots-{level}")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots, level = roots.drop("moved"), level + 1


def group_spellings(spark: SparkSession, words: DataFrame, ratio: int = RATIO, crowded: int = CROWDED) -> DataFrame:
    """Each ``word`` with its ``form``, ``root``, frequency ``n``, number of near words ``n_near`` and the form's frequency ``form_n``.

    ``words`` has distinct words and their frequency ``n``, as :func:`frequent_words` gives them.
    """
    work = run_dir(spark, "spellings")
    words = materialize(spark, words.select("word", "n"), f"{work}/words")
    more_frequent = F.col("near_n") >= ratio * F.col("n")
    joined = words.join(near_words(spark, words, work, crowded), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(more_frequent, F.col("near_word")).alias("form"), F.when(more_frequent, F.col("near_n")).alias("form_n"),
    )
    joined = materialize(spark, joined, f"{work}/forms")
    roots = _roots(spark, joined.where("form is not null"), work)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
