"""Group documents whose sets of five-word shingles are at least 75% alike.

Candidates come from an LSH forest.  Each document has ``TREES`` short sequences
of min-hashes; for each tree, all documents are sorted by their sequence, and
each is compared with the documents next to it, which share its longest
prefixes.  So the depth at which documents meet follows how crowded their region is.
Where more documents share a prefix than are compared that way, as copies of one
original or pages of one template do, all of them that are not in one group yet are
compared on their full sets, in pieces of bounded size.

Documents with the same set count as one before that, so exact copies cost
nothing.  Candidates far below the threshold by their min-hashes are dropped;
the others are confirmed on their full sets: first the likeliest partner of each
document, then every pair that could still join two groups.  Groups are the
connected components of confirmed links.

A text of fewer than five words is one shingle, its whole sequence.  Null texts
and texts without words are linked with nothing, nor are rows without an id.
Repeated rows get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.llm.components import connected_components
from tidyrates.llm.text import grouped, mix, runs, slices, words
from tidyrates.sources.sinks import materialize, run_dir

SHINGLE = 5  # words
PERCENT = 75  # least similarity
TREES, DEPTH = 16, 4
NEIGHBOURS = 4  # compared on either side in each order
CROWDED_DEPTH = 3  # min-hashes that all documents of a crowded region share
PIECE = 250_000  # shingles of a crowded region in one piece; two pieces are compared at a time
LEAST_ESTIMATE = 0.5  # about five standard errors below the threshold
HASH_BYTES = 5  # of each shingle in a full set; two of a pair's shingles meet by chance about never

FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, keys binary, sketch binary"


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and their number per text."""
    hashes, counts = runs(words(column), SHINGLE)
    texts = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, texts))
    hashes = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.bincount(texts[new], minlength=len(counts))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its set, its sequences, and four bits of each min-hash."""
    for batch in slices(batches):
        hashes, counts = _shingles(batch.column("text"))
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        begins = (np.cumsum(counts) - counts)[full]
        digests = [np.add.reduceat(mix(hashes ^ np.uint64(salt)), begins).view(np.int64) for salt in (1, 2)]
        lowest = np.stack([(np.minimum.reduceat(hashes * factor, begins) >> np.uint64(16)).astype(np.uint32) for factor in FACTORS], axis=1)
        bits = (lowest & 15).astype(np.uint8)
        columns = [batch.column("doc_id").take(pa.array(full)), pa.array(counts[full].astype(np.int64)), *map(pa.array, digests)]
        columns += [_binary(lowest.astype(">u4")), _binary(bits[:, ::2] << 4 | bits[:, 1::2])]
        yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_high", "set_low", "keys", "sketch"])


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a table of numbers."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _table(column: pa.Array, width: int) -> np.ndarray:
    """The bytes of binary values of equal length, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows next to each other in sorted order.

    Pairs at the border of two tasks are left to the other trees.
    """
    last = None
    for batch in batches:
        ids, sizes, tree = (batch.column(n).to_numpy() for n in ("doc_id", "n_shingles", "tree"))
        now = [ids, sizes, tree, _table(batch.column("key"), 4 * DEPTH), _table(batch.column("sketch"), TREES * DEPTH // 2)]
        ids, sizes, tree, keys, sketches = [np.concatenate(pair) for pair in zip(last, now)] if last else now
        old, found = len(ids) - len(now[0]), []
        for step in range(1, NEIGHBOURS + 1):
            a, b = np.arange(len(ids) - step), np.arange(step, len(ids))
            near = (b >= old) & (tree[a] == tree[b]) & (keys[a, :4] == keys[b, :4]).all(axis=1)
            near &= 100 * np.minimum(sizes[a], sizes[b]) >= PERCENT * np.maximum(sizes[a], sizes[b])
            a, b = a[near], b[near]
            other = sketches[a] ^ sketches[b]
            alike = ((other >> 4 == 0).sum(axis=1) + (other & 15 == 0).sum(axis=1)) / (TREES * DEPTH)
            likely = (alike - 1 / 16) / (15 / 16) >= LEAST_ESTIMATE
            a, b = ids[a[likely]], ids[b[likely]]
            found.append((np.minimum(a, b), np.maximum(a, b), alike[likely]))
        last = [x[-NEIGHBOURS:] for x in (ids, sizes, tree, keys, sketches)]
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "alike"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, counts = _shingles(batch.column("text"))
        short = np.ascontiguousarray(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
        sets = pa.array([part.tobytes() for part in grouped(short, counts)], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), sets], names=["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are alike enough."""
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            both = np.concatenate([_numbers(left), _numbers(right)])
            union = len(np.unique(both))
            linked.append(100 * (len(both) - union) >= PERCENT * union)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _numbers(shingles: bytes) -> np.ndarray:
    wide = np.zeros((len(shingles) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(shingles, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(np.uint64).ravel()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").mapInArrow(_confirm, "a long, b long")


def _link_region(rows: pa.Table) -> pa.Table:
    """Links between the groups of a region's documents: enough to join all groups that belong together."""
    ids, group = rows.column("doc_id").to_numpy(), np.unique(rows.column("of").to_numpy(), return_inverse=True)[1]
    sets = [_numbers(x) for x in rows.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    begins = np.cumsum(sizes) - sizes
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked, links = np.zeros(len(shingles), dtype=bool), []
    for row in np.flatnonzero(group != np.bincount(group).argmax()):  # pairs with the largest group are found from the other side
        own = places[begins[row] : begins[row] + sizes[row]]
        marked[own] = True
        both = np.add.reduceat(marked[places], begins, dtype=np.int64)
        marked[own] = False
        alike = (100 * both >= PERCENT * (sizes + sizes[row] - both)) & (group != group[row])
        joined, first = np.unique(group[alike], return_index=True)
        links += [(ids[row], other) for other in ids[alike][first]]
        group[np.isin(group, joined)] = group[row]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _crowded_links(regions: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join groups within crowded regions; ``regions`` has ``region``, ``doc_id`` and ``n_shingles``."""
    placed = regions.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("of")), "doc_id", "left")
    placed = placed.withColumn("of", F.coalesce("of", "doc_id"))
    pieces = F.ceil(F.sum("n_shingles") / PIECE).cast("int").alias("pieces")
    split = placed.groupBy("region").agg(pieces, F.min("of").alias("low"), F.max("of").alias("high")).where("low < high")
    placed = placed.join(split.select("region", "pieces"), "region").withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: (x != F.col("piece")) | (F.col("pieces") == 1))
    placed = placed.withColumn("other", F.explode(others))
    pair = [F.least("piece", "other").alias("first"), F.greatest("piece", "other").alias("second")]
    placed = placed.select("region", *pair, "doc_id", "of").join(sets, "doc_id")
    return placed.groupBy("region", "first", "second").applyInArrow(_link_region, "a long, b long")


def group_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest id that confirmed links reach, and ``kept``
    is true where that is the document's own.
    """
    work = run_dir(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(spark, texts.where("doc_id is not null").mapInArrow(_sketch, SKETCH_SCHEMA), f"{work}/sketches")
    same_set = ["set_high", "set_low"]
    distinct = sketches.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    members = sketches.select("doc_id", "n_shingles", *same_set).join(distinct, same_set).drop(*same_set)
    firsts = sketches.join(distinct.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    placed = firsts.select("doc_id", "n_shingles", "sketch", "keys", tree.alias("tree"))
    placed = placed.withColumn("key", F.substring("keys", F.col("tree") * 4 * DEPTH + 1, F.lit(4 * DEPTH))).drop("keys")
    order = ["tree", "key", F.xxhash64("doc_id")]
    near = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, "a long, b long, alike double")
    pairs = materialize(spark, near.groupBy("a", "b").agg(F.max("alike").alias("alike")), f"{work}/pairs")

    region = F.xxhash64("tree", F.substring("key", 1, 4 * CROWDED_DEPTH)).alias("region")
    regions = placed.select(region, "doc_id", "n_shingles")
    crowded = regions.groupBy("region").count().where(F.col("count") > NEIGHBOURS + 1).select("region")
    regions = materialize(spark, regions.join(crowded, "region"), f"{work}/regions")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(regions.select("doc_id")).distinct()
    sets = texts.join(ends.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles binary")
    sets = materialize(spark, sets.dropDuplicates(["doc_id"]), f"{work}/sets")
    likeliest = pairs.groupBy("a").agg(F.max(F.struct("alike", F.col("b"))).alias("best")).select("a", "best.b")
    likeliest = likeliest.unionByName(pairs.groupBy("b").agg(F.max(F.struct("alike", F.col("a"))).alias("best")).select("best.a", "b"))
    links = materialize(spark, _confirmed(likeliest.distinct(), sets), f"{work}/links-1")
    groups = connected_components(spark, links, f"{work}/groups-1")
    group = {end: groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in ("a", "b")}
    open_pairs = pairs.join(likeliest, ["a", "b"], "left_anti").join(group["a"], "a", "left").join(group["b"], "b", "left")
    open_pairs = open_pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    more = materialize(spark, links.unionByName(_confirmed(open_pairs, sets)), f"{work}/links-2")
    groups = materialize(spark, connected_components(spark, more, f"{work}/groups-2"), f"{work}/groups")
    last = materialize(spark, more.unionByName(_crowded_links(regions, groups, sets)), f"{work}/links-3")
    groups = materialize(spark, connected_components(spark, last, f"{work}/groups-3"), f"{work}/groups-4")

    found = members.join(groups.withColumnRenamed("node", "first"), "first", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")).dropDuplicates(["doc_id"])
    return (
        texts.select("doc_id").join(found, "doc_id", "left")
        .withColumns({"n_shingles": F.coalesce("n_shingles", F.lit(0)), "component_id": F.coalesce("component_id", "doc_id")})
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents, all columns, that are the first of their group."""
    copies = group_near_duplicates(spark, documents).where(~F.col("kept")).select(F.col("doc_id").alias("copy"))
    return documents.join(copies.hint("shuffle_hash"), documents["doc_id"] == copies["copy"], "left_anti")
