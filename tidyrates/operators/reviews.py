"""Analyst review log: current verdicts and agreement with the outlier rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per reviewed quote: the verdict of its latest review (error wins ties).

    Pending reviews (null verdict) are ignored.  ``reviews`` counts the
    non-null verdicts and ``disagreement`` tells whether both verdicts occur.
    """
    r = reviews.filter(F.col("verdict").isNotNull())
    is_error = F.col("verdict") == F.lit("error")
    g = r.groupBy("quote_id").agg(
        F.max(F.struct(F.col("reviewed_at"), is_error.alias("e"))).alias("_last"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(is_error).alias("_errors"),
    )
    return g.select(
        "quote_id",
        F.when(F.col("_last.e"), F.lit("error")).otherwise(F.lit("valid")).alias("verdict"),
        F.col("_last.reviewed_at").alias("reviewed_at"),
        "reviews",
        ((F.col("_errors") > 0) & (F.col("_errors") < F.col("reviews"))).alias("disagreement"),
    )


def agreement(marked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per (year, flagged, verdict): quotes with a verdict, crossing rule flags and verdicts."""
    rows = marked.select("quote_id", "rate_year", F.col("is_outlier").alias("flagged"))
    return (
        rows.join(verdicts.select("quote_id", "verdict"), "quote_id", "inner")
        .groupBy("rate_year", "flagged", "verdict")
        .agg(F.count(F.lit(1)).alias("quotes"))
    )
