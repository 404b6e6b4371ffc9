"""Stored monthly summaries of how rates move, from which any span of months is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import SERIES

SIZE = 2000  # of a sketch: ranks are then off by about 0.15%, whatever the number of changes
PERCENTILES = {"p01": 0.01, "p05": 0.05, "median": 0.5, "p95": 0.95, "p99": 0.99}


def monthly_changes(quotes: DataFrame) -> DataFrame:
    """One mergeable ``sketch`` of the changes from quote to quote per currency and ``month``, over all sources.

    ``month`` counts months from year 0.  A series' first quote and one after a zero rate have no change.
    """
    rate = F.col("central_rate").cast("double")
    change = F.try_divide(rate, F.lag(rate).over(Window.partitionBy(*SERIES).orderBy("rate_date"))) - 1
    month = F.year("rate_date") * 12 + F.month("rate_date") - 1
    changes = quotes.select("currency", month.alias("month"), change.alias("change")).where("change is not null")
    return changes.groupBy("currency", "month").agg(F.kll_sketch_agg_double("change", F.lit(SIZE)).alias("sketch"))


def change_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Percentiles of the changes in every currency's month and the ``months - 1`` before it, from the summaries alone."""
    held = summaries.select("currency", F.col("month").alias("until"))
    spans = summaries.select("currency", "sketch", F.explode(F.sequence("month", F.col("month") + months - 1)).alias("until"))
    merged = spans.join(held, ["currency", "until"], "left_semi").groupBy("currency", "until").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        "currency", F.floor(F.col("until") / 12).cast("int").alias("rate_year"), (F.col("until") % 12 + 1).cast("int").alias("month_num"),
        F.kll_sketch_get_n_double("sketch").alias("observations"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p).cast("double")).alias(name) for name, p in PERCENTILES.items()],
    )
