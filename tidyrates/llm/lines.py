"""Remove lines that many documents share, keeping each in one document.

A line's key is the line without outer ASCII blanks and with A-Z in lower case.
Keys of at least ``min_length`` characters found in at least ``min_docs``
documents lose all their lines, except in the document with the largest id.

Hashed keys are range-partitioned and sorted by key, document (largest first)
and position, so a key that a third of all documents hold spreads over several
tasks.  Each task streams over its sorted rows and passes on the keys that
enough documents share.  The outcome is one compressed bitmap of kept lines per
document; texts are only read again to apply it.

Null and empty texts have one empty line, which stays.  Rows that share an id
count as one document, and each row keeps a bitmap of its own.  A null id sorts
below all others.  Other columns are kept as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.llm.text import slices
from tidyrates.sources.sinks import materialize, run_dir

BLANK = b" \t\n\x0b\x0c\r"
ROWS = 50_000  # of an output batch
LINE_SCHEMA = "key_high long, key_low long, doc_id long, version int, position int"


def _versions(documents: DataFrame) -> DataFrame:
    """``version`` tells rows of one id with different texts apart."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def _hash_lines(min_length: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, rows, positions = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for position, line in enumerate(text.split(b"\n")):
                    key = line.strip(BLANK).lower()
                    if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
                        keys.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        positions.append(position)
            halves = np.frombuffer(b"".join(keys), ">i8").reshape(-1, 2).astype(np.int64)
            at = pa.array(rows, pa.int64())
            yield pa.record_batch(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(at), batch.column("version").take(at), pa.array(positions, pa.int32())],
                names=["key_high", "key_low", "doc_id", "version", "position"],
            )

    return hashed


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _shared_keys(min_docs: int):
    """Pass on the rows of keys with enough documents in sorted order.

    The first and last key of a task may go on in its neighbours, so their rows always pass.
    """

    def passed(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        for number, (_, run) in enumerate(groupby(rows, key=lambda r: r[:2])):
            held, docs, before = [], 0, object()
            for row in run:
                docs, before = docs + (row[2] != before), row[2]
                if number and docs < min_docs:
                    held.append(row)
                else:
                    yield from held
                    held = []
                    yield row
        yield from held

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows = None, []

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield batch

        for row in passed(_rows(seen())):
            rows.append(row)
            if len(rows) == ROWS:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return streamed


def _to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for dropped in batch.column("dropped").to_pylist():
            keep = np.ones((max(dropped) // 8 + 1) * 8, dtype=bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([batch.column("doc_id"), batch.column("version"), pa.array(maps, pa.binary())], names=["doc_id", "version", "keep"])


def keep_bitmaps(spark: SparkSession, documents: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """A bitmap of kept lines for each document that loses some: ``doc_id``, ``version``, ``keep``.

    ``keep`` is zlib-compressed, with a bit per line, the first line in the highest
    bit; lines past its end stay.
    """
    work = run_dir(spark, "shared-lines")
    lines = materialize(spark, _versions(documents).mapInArrow(_hash_lines(min_length), LINE_SCHEMA), f"{work}/lines")
    order = ["key_high", "key_low", F.col("doc_id").desc(), "version"]
    sorted_lines = lines.repartitionByRange(*order).sortWithinPartitions(*order, "position")
    shared = materialize(spark, sorted_lines.mapInArrow(_shared_keys(min_docs), LINE_SCHEMA), f"{work}/shared")
    key = ["key_high", "key_low"]
    holders = shared.groupBy(*key, "doc_id").agg(F.lit(1).alias("one")).groupBy(*key)
    holders = holders.agg(F.count("one").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= min_docs).drop("docs")
    dropped = shared.join(holders, key).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    grouped = dropped.groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped"))
    return grouped.mapInArrow(_to_bitmaps, "doc_id long, version int, keep binary")


def kept_lines(text: bytes, keep: bytes | None) -> tuple[int, int, bytes]:
    """Apply a bitmap: number of lines, number dropped, and the remaining text."""
    if keep is None:
        return text.count(b"\n") + 1, 0, text
    lines = text.split(b"\n")
    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    left = [line for line, stay in zip(lines, stays.tolist()) if stay] + lines[len(stays) :]
    return len(lines), len(lines) - len(left), b"\n".join(left)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        done = [kept_lines(text, keep) for text, keep in zip(texts, batch.column("keep").to_pylist())]
        counts, dropped, left = zip(*done)
        names = [n for n in batch.schema.names if n not in ("text", "keep")]
        yield pa.record_batch(
            [*(batch.column(n) for n in names), pa.array(left, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            names=[*names, "text", "n_lines", "n_dropped"],
        )


def drop_shared_lines(spark: SparkSession, documents: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """Every document as ``row`` (its columns), ``text`` (kept lines), ``n_lines`` and ``n_dropped``."""
    bitmaps = keep_bitmaps(spark, documents, min_length, min_docs)
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"),
        F.col("doc_id").cast("long").alias("of"), F.hash("text").alias("hashed"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    match = F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("hashed") == F.col("version"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), match, "left").select("row", "text", "keep")
    schema = joined.select("row", "text").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(_apply, schema)
