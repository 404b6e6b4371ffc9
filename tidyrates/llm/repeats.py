"""Remove long byte strings that occur more than once, anywhere in the corpus.

Every byte covered by a ``LENGTH``-byte string that also starts elsewhere goes.
Strings lie within one document, and all are judged on the input.

Texts are parsed into phrases by their content: a phrase ends where a rolling
hash is the smallest within a window, so equal strings are parsed alike wherever
they stand, and no phrase is longer than the window.  All strings that start in
one phrase share a core after its end.  Phrases whose core occurs once hold no
repeat; they are most of ordinary text and go no further.  Phrases that repeat
together with all their strings are settled as a whole, so highly repetitive text
costs one entry per phrase.  Only phrases at the edges of a repeat are looked at
more closely, each against one example of every other phrase with its core: first
by parts of ``PART`` strings, then string by string where a part may repeat.

Null texts count as empty and lose nothing.  Rows that share an id count as
separate documents, so a repeated row is a repeat.  Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.llm.text import CHUNK, mix, powers, slices, utf8
from tidyrates.sources.sinks import materialize, run_dir

LENGTH = 400  # bytes
WINDOW = 256  # longest phrase; a power of two
GRAM = 8  # bytes of the rolling hash
CORE = LENGTH - WINDOW + 1
PART = 16  # strings compared together at the edge of a repeat
PHRASES = "doc_id long, version long, first int, last int, core long, whole long"


class _Hasher:
    """Hashes of any byte range of ``data``, from prefix sums over its grams."""

    def __init__(self, data: np.ndarray):
        self.n = max(0, len(data) - GRAM + 1)
        grams = np.ndarray(self.n, "<u8", np.ascontiguousarray(data), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15) if self.n else np.empty(0, np.uint64)
        self.grams = grams ^ (grams >> np.uint64(32))
        up, self.down = powers(self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(self.grams * up[: self.n], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends - GRAM + 1] - self.sums[starts]) * self.down[starts])


def _phrase_ends(hasher: _Hasher, strings: int) -> np.ndarray:
    """For each of the first ``strings`` starts, where its phrase ends: the leftmost smallest hash in the window."""
    low = np.uint64((1 << 23) - 1)
    ranked = (hasher.grams & ~low) | np.arange(hasher.n, dtype=np.uint64)
    step = 1
    while step < WINDOW:
        ranked = np.minimum(ranked[:-step], ranked[step:])
        step *= 2
    return (ranked[:strings] & low).astype(np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every phrase in which strings start: the first and last start, and hashes of its core and of all its strings."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        for begin in range(0, len(data) - LENGTH + 1, CHUNK):
            hasher = _Hasher(data[begin : begin + CHUNK + LENGTH])
            strings = min(CHUNK, len(data) - begin - LENGTH + 1)
            ends = _phrase_ends(hasher, strings)
            firsts = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]]))
            lasts = np.append(firsts[1:], strings) - 1
            ends = ends[firsts]
            text = np.searchsorted(offsets, ends + begin, side="right") - 1
            firsts = np.maximum(firsts, offsets[text] - begin)
            lasts = np.minimum(lasts, offsets[text + 1] - LENGTH - begin)
            held = firsts <= lasts
            firsts, lasts, ends, text = firsts[held], lasts[held], ends[held], text[held]
            core = hasher.ranges(ends, ends + CORE)
            whole = mix(hasher.ranges(firsts, lasts + LENGTH) + (ends - firsts).astype(np.uint64))
            rows = pa.array(text)
            columns = [batch.column("doc_id").take(rows), batch.column("version").take(rows)]
            columns += [pa.array((x + begin - offsets[text]).astype(np.int32)) for x in (firsts, lasts)]
            yield pa.record_batch([*columns, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], names=["doc_id", "version", "first", "last", "core", "whole"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The phrases listed beside each text, some 2 MB of text at a time.

    Yields a hasher, the phrases' first and last starts in its data, their cores, and
    a function that makes an output batch from phrase numbers and columns.
    """
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        lists = batch.column("phrases")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        first, last, core = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        first, last = first + offsets[row], last + offsets[row]
        for begin in range(0, len(data), CHUNK):
            here = np.flatnonzero((first >= begin) & (first < begin + CHUNK))
            if not len(here):
                continue

            def output(phrases: np.ndarray, starts: dict[str, np.ndarray], hashes: dict[str, np.ndarray], begin=begin, here=here, batch=batch, row=row, offsets=offsets) -> pa.RecordBatch:
                rows = row[here[phrases]]
                columns = {n: batch.column(n).take(pa.array(rows)) for n in ("doc_id", "version")}
                columns |= {n: pa.array((x + begin - offsets[rows]).astype(np.int32)) for n, x in starts.items()}
                columns |= {n: pa.array(x.view(np.int64)) for n, x in hashes.items()}
                return pa.record_batch(list(columns.values()), names=list(columns))

            yield _Hasher(data[begin : begin + CHUNK + WINDOW + LENGTH]), first[here] - begin, last[here] - begin, core[here].view(np.uint64), output


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, the group of each member and its place there."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split phrases into parts, counted back from the phrase's end, each with a hash of what its strings share."""
    for hasher, first, last, core, output in _listed(batches):
        ends = _phrase_ends(hasher, int(first.max()) + 1)[first]
        lowest = (ends - last) // PART
        phrase, place = _spread((ends - first) // PART - lowest + 1)
        part = lowest[phrase] + place
        top = ends[phrase] - part * PART
        shared = hasher.ranges(top, top - PART + 1 + LENGTH) ^ mix(part.astype(np.uint64) + core[phrase])
        starts = {"first": np.maximum(first[phrase], top - PART + 1), "last": np.minimum(last[phrase], top)}
        yield output(phrase, starts, {"core": mix(shared)})


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string that starts in the given parts."""
    for hasher, first, last, core, output in _listed(batches):
        part, place = _spread(last - first + 1)
        start = first[part] + place
        yield output(part, {"start": start}, {"core": core[part], "string": hasher.ranges(start, start + LENGTH)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, removed, spans, kept = [], [], [], []
        for text, firsts, lasts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("firsts").to_pylist(), batch.column("lasts").to_pylist()):
            sizes.append(len(text))
            if firsts is None:
                removed.append(0), spans.append(0), kept.append(text)
                continue
            edges = np.bincount(firsts, minlength=len(text) + 1) - np.bincount(np.asarray(lasts) + LENGTH, minlength=len(text) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Every document's remaining bytes: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``."""
    work = run_dir(spark, "repeats")
    place = ["doc_id", "version"]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    phrases = materialize(spark, texts.mapInArrow(_parse, PHRASES), f"{work}/phrases")
    cores = phrases.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    repeated = materialize(spark, phrases.join(cores, "core"), f"{work}/repeated")

    example = F.min(F.struct(*place, "first", "last")).alias("example")
    kinds = materialize(spark, repeated.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), example), f"{work}/kinds")
    settled = repeated.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select(*place, "first", "last")

    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    match = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in place]

    def beside(found: DataFrame) -> DataFrame:
        return found.withColumnsRenamed({c: f"of_{c}" for c in place}).hint("shuffle_hash")

    def with_text(found: DataFrame) -> DataFrame:
        """Phrases next to their text; all steps share one shuffle of the texts."""
        grouped = found.groupBy(*place).agg(F.collect_list(F.struct("first", "last", "core")).alias("phrases"))
        return texts.join(beside(grouped), match).select(*place, "text", "phrases")

    def repeating(found: DataFrame, *key: str) -> DataFrame:
        return found.join(found.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key), [*key])

    parts = with_text(kinds.join(mixed, "core").select("example.*", "core")).mapInArrow(_split, "doc_id long, version long, first int, last int, core long")
    parts = materialize(spark, repeating(parts, "core"), f"{work}/parts")
    strings = with_text(parts).mapInArrow(_hash_strings, "doc_id long, version long, start int, core long, string long")
    found = repeating(strings, "core", "string").select(*place, F.col("start").alias("first"), F.col("start").alias("last"))

    spans = settled.unionByName(found).groupBy(*place).agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    joined = texts.join(beside(spans), match, "left").select("doc_id", "text", "firsts", "lasts")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
