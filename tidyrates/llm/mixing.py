"""Mix documents of several sources to target weights, by words.

Every source is given a target number of words.  A source whose target exceeds
its size is read in whole epochs first; what is still missing is drawn without
replacement by Efraimidis-Spirakis sampling: each document gets an exponential
key scaled by its quality weight, documents are sorted by key within their
source, and the running sum of their sizes is cut at the word budget.

The sort is never done for a whole source.  Keys are counted into bins, the bin
that holds the cut is found from the bins' sums, and only its documents are
sorted.  The outcome is one row per source (:func:`plan_mix`), from which every
document's part follows without moving its text (:func:`take`).

Null texts have size 0 and are never taken; null sources form one source, the
last.  Extra columns don't matter.  Repeated rows of one id are drawn together
and share a cut evenly.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyrates.sources.sinks import materialize, run_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[0-9|<>{}=_/\\]"
BIN_ROWS = 50_000  # documents sorted together near a source's cut, about


def size() -> Column:
    """Words of a text."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def prose_quality() -> Column:
    """Between 0 and 1: falls as digits, markup and table symbols crowd the text."""
    text = F.coalesce("text", F.lit(""))
    return 1 / (1 + 20 * F.regexp_count(text, F.lit(SYMBOL)) / F.greatest(F.length(text), F.lit(1)))


def draw_key(quality: Column, seed: int = 17) -> Column:
    """Exponential sampling key at the rate ``quality``; small keys are drawn first.

    It depends on the id, the seed and the quality only, so reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-6))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``docs``, ``target``.

    Weights repeat over the sources in code point order.  No target exceeds
    ``most_epochs`` times its source's size; the excess goes to the others by
    weight.  With the sources sorted by how soon they fill up, the share per
    unit of weight is the largest value of "words left / weight left".
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1))
        .withColumn("limit", most_epochs * F.col("source_size"))
    )
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", (F.sum("source_size").over(everything) - filled) / weight_left)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "docs", "target")
    )


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """One row per source: its target, whole epochs, and the last key drawn for the rest.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and ``key``.  Of the documents at
    ``last`` (one, unless rows repeat) the mix takes the share ``part``.
    """
    targets = (
        source_targets(sizes, weights, most_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    )
    drawn = targets.where("rest > 0").select(F.col("source").alias("of"), "rest", F.ceil(F.col("docs") / BIN_ROWS).alias("bins"))
    placed = sizes.join(drawn, F.col("source").eqNullSafe(F.col("of"))).withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * F.col("bins")))
    bins = placed.groupBy("of", "rest", "bin").agg(F.sum("size").alias("binned"))
    bins = bins.withColumn("before", F.sum("binned").over(Window.partitionBy("of").orderBy("bin")) - F.col("binned"))
    cut_bins = bins.where("before < rest and rest <= before + binned").select(F.col("of").alias("cut_of"), F.col("bin").alias("cut_bin"), "before")
    in_bin = placed.join(cut_bins, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("bin") == F.col("cut_bin")))
    order = Window.partitionBy("of").orderBy("key", "doc_id")
    cuts = (
        in_bin.groupBy("of", "rest", "before", "key", "doc_id")
        .agg(F.sum("size").alias("tied"))
        .withColumn("left", F.col("rest") - F.col("before") - F.sum("tied").over(order) + F.col("tied"))
        .where("left > 0 and left <= tied")
        .select("of", F.struct("key", "doc_id").alias("last"), (F.col("left") / F.col("tied")).alias("part"))
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "epochs", "last", "part")


def take(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with ``doc_id``, ``source``, ``size`` and ``key``.

    Pass a written plan: Spark then knows that it is small, and documents stay where they are.
    """
    plan = plan.withColumnRenamed("source", "of")
    here = F.struct("key", "doc_id")
    drawn = F.when(here < F.col("last"), F.col("size")).when(here == F.col("last"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    return (
        documents.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("taken", (F.col("epochs") * F.col("size") + drawn).cast("long"))
        .drop("of", "epochs", "last", "part", "key")
    )


def mix(spark: SparkSession, documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """The documents that the mix takes, with ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts words with repeats: twice the size means two readings.  A
    column of the documents with one of these names is replaced.
    """
    measures = {"size": size(), "key": draw_key(prose_quality())}
    work = run_dir(spark, "source-mix")
    sizes = materialize(spark, documents.select("doc_id", "source", *[c.alias(n) for n, c in measures.items()]), f"{work}/sizes")
    plan = materialize(spark, plan_mix(sizes, weights, most_epochs), f"{work}/plan")
    added = ["size", "source_size", "target", "taken"]
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in added]).alias("row")
    taken = take(documents.select(row, "doc_id", "source", *[c.alias(n) for n, c in measures.items()]), plan)
    return taken.where("taken > 0").select("row.*", *added)
