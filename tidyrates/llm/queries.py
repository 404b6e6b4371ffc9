"""Corpus queries: each reads its whole tables from a folder and returns a result per row.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.llm import centroids, contamination, lines, mixing, near_duplicates, personal_data, repeats, secrets, spellings, token_counts, toxicity, vector_search
from tidyrates.sources.sinks import materialize, run_dir


def _fold() -> Column:
    """A fixed fifth-by-fifth split of the documents, from 0 to 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(4))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many many documents share, and a digest of what stays."""
    kept = lines.drop_shared_lines(spark, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, and how many of them a mix of the sources by weight takes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = documents.select("doc_id", "source", mixing.size().alias("size"), mixing.draw_key(mixing.prose_quality()).alias("key"))
    work = run_dir(spark, "source-mix")
    sizes = materialize(spark, sizes, f"{work}/sizes")
    plan = materialize(spark, mixing.plan_mix(sizes), f"{work}/plan")
    return mixing.take(sizes, plan).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats, edited copies included, with its alignment score."""
    return contamination.find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, by a model that never saw a fifth of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = _fold() == 0
    model = toxicity.train(documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near duplicates it belongs to, and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the bytes that long repeated strings cover, and a digest of the others."""
    cut = repeats.remove_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _span_digest(kinds: list[str], strong: int) -> dict[str, Column]:
    """Counts and digests of ``found``, an array of (start, kind, end); the first ``strong`` kinds are counted."""
    names = F.array(*[F.lit(kind) for kind in kinds])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(place: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == place)).cast("long")

    counts = {f"n_{kind}": count(i) for i, kind in enumerate(kinds[:strong])}
    return counts | {"base_sha256": F.sha2(joined(F.filter("found", lambda x: x["kind"] < strong)), 256), "spans": joined(F.col("found"))}


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where it holds credentials, and how many of each certain kind."""
    found = secrets.find_secrets(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[c.alias(n) for n, c in _span_digest(list(secrets.KINDS), len(secrets.STRONG)).items()])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return vector_search.nearest_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 100 = 0")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where it holds personal data, and how many of each certain kind."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[c.alias(n) for n, c in _span_digest(list(personal_data.KINDS), len(personal_data.BASE)).items()])


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the frequent spelling that each is a variant of.

    To have variants to find, one character is left out of about every 31st occurrence.
    """
    chance = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word"))
    at = (chance % F.length("word")).cast("int")
    shortened = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    altered = F.when(chance % 31 == 0, shortened).otherwise(F.col("word"))
    return spellings.group_spellings(spark, spellings.frequent_words(spark.read.parquet(f"{data_dir}/documents.parquet"), altered))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with each cluster's inertia and a digest of its centroid."""
    assigned, centres = centroids.cluster_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))

    def total(by: DataFrame, name: str) -> DataFrame:
        return by.agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias(name))

    digests = spark.createDataFrame([(i, centroids.centroid_digest(c)) for i, c in enumerate(centres)], "cluster int, centroid_sha256 string")
    clusters = total(assigned.groupBy("cluster"), "cluster_inertia").join(digests, "cluster").crossJoin(total(assigned.groupBy(), "inertia"))
    joined = assigned.join(F.broadcast(clusters), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_sizes(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is longer than a context of ``limit`` tokens.

    The vocabulary is a file for the tokenizers library, by default one in the folder named by ``TOKENIZER_DIR``.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
