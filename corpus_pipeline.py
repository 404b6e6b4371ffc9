"""Turn raw documents into a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it lets
through.  :func:`run` writes every stage's result to the shared folder and reads
it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.llm import contamination, lines, mixing, near_duplicates, toxicity
from tidyrates.sources.sinks import materialize, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many documents share from all but one of them."""
    cut = lines.drop_shared_lines(spark, docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item."""
    return contamination.drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw each source's share of the mix; ``taken`` says how many words of a document it holds."""
    return mixing.mix(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of ``data_dir``."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"{work}/{name}")
    return docs
