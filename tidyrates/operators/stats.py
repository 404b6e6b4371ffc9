"""Descriptive statistics per group: extremes, means, exact and approximate quantiles.

Exact quantiles sort each group's values in an array; groups are (series, year)
over deduplicated quotes, so a group holds at most one value per day.  For
groups without such a bound use :func:`approx_quartiles`, which keeps a
fixed-size sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import RATE_COLUMNS, SERIES
from tidyrates.functions.numeric import discrete_quantile, interpolated_quantile, row_spread

SERIES_YEAR = (*SERIES, "rate_year")


def exact_mean(c) -> F.Column:
    """Aggregate: arithmetic mean as a double, from the exact decimal sum."""
    return (F.sum(c) / F.count(c)).cast("double")


def _unpivot_structs(df: DataFrame, by, structs) -> DataFrame:
    """One output row per struct: the group columns followed by the struct fields."""
    return df.select(*by, F.inline(F.array(*structs)))


def describe_by(df: DataFrame, cols=RATE_COLUMNS, by=SERIES_YEAR) -> DataFrame:
    """Per group and rate column: count, min, max, mean, exact quartiles and sample stddev."""
    aggs = [F.count(F.lit(1)).alias("observations")]
    for c in cols:
        aggs += [
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            exact_mean(c).alias(f"{c}__mean"),
            F.array_sort(F.collect_list(c)).alias(f"{c}__v"),
            F.stddev_samp(c).alias(f"{c}__sd"),
        ]
    g = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("rate_column"),
            F.col("observations"),
            F.col(f"{c}__min").alias("min_rate"),
            F.col(f"{c}__max").alias("max_rate"),
            F.col(f"{c}__mean").alias("mean_rate"),
            interpolated_quantile(f"{c}__v", "0.25").cast("double").alias("q1"),
            interpolated_quantile(f"{c}__v", "0.5").cast("double").alias("median"),
            interpolated_quantile(f"{c}__v", "0.75").cast("double").alias("q3"),
            F.col(f"{c}__sd").alias("stddev"),
        )
        for c in cols
    ]
    return _unpivot_structs(g, by, structs)


def median_spread(df: DataFrame, cols=RATE_COLUMNS, by=SERIES_YEAR) -> DataFrame:
    """Per group: the exact continuous median of each column and their spread.

    ``min_distance`` is the sum over the medians of ``floor(|median - t|)`` with
    ``t`` the mean of the medians, computed exactly.
    """
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.array_sort(F.collect_list(c)).alias(f"{c}__v") for c in cols],
    )
    medians = {f"{c}__m": interpolated_quantile(f"{c}__v", "0.5") for c in cols}
    g = g.withColumns(medians)
    return g.select(
        *by,
        "observations",
        *[F.col(f"{c}__m").cast("double").alias(f"median_{c.split('_')[0]}") for c in cols],
        row_spread([f"{c}__m" for c in cols]).alias("min_distance"),
    )


def rank_median(df: DataFrame, col: str = "central_rate", by=SERIES_YEAR) -> DataFrame:
    """Per group: rank-based median, the legacy rank pick, mean, extremes and stddev.

    Values are ranked ascending from 1 (ties take consecutive ranks).  ``median``
    averages the values ranked ``(n+1) div 2`` and ``(n+2) div 2``;
    ``legacy_median`` is the value ranked ``(n-1) div 2``, null below three rows.
    """
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("datapoints"),
        F.array_sort(F.collect_list(col)).alias("_v"),
        exact_mean(col).alias("mean_rate"),
        F.min(col).alias("min_rate"),
        F.max(col).alias("max_rate"),
        F.stddev_samp(col).alias("stddev"),
    )
    n = F.col("datapoints").cast("int")
    lo = F.element_at("_v", F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at("_v", F.floor((n + 2) / 2).cast("int"))
    legacy_rank = F.floor((n - 1) / 2).cast("int")
    return g.select(
        *by,
        "datapoints",
        ((lo + hi) / F.lit(2)).cast("decimal(38,6)").alias("median"),
        F.when(legacy_rank >= 1, F.element_at("_v", F.greatest(legacy_rank, F.lit(1)))).alias("legacy_median"),
        "mean_rate",
        "min_rate",
        "max_rate",
        "stddev",
    )


def median_cont_vs_disc(df: DataFrame, col: str = "central_rate", by=SERIES_YEAR) -> DataFrame:
    """Per group: interpolated median against the discrete (observed) median."""
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("observations"), F.array_sort(F.collect_list(col)).alias("_v")
    )
    return g.select(
        *by,
        "observations",
        interpolated_quantile("_v", "0.5").cast("double").alias("median_cont"),
        discrete_quantile("_v", "0.5").alias("median_disc"),
    )


def attach_group_stats(df: DataFrame, col: str = "central_rate", by=SERIES_YEAR) -> DataFrame:
    """Put the group's count, min, max, mean and sample stddev of ``col`` on every row."""
    w = Window.partitionBy(*by)
    return df.withColumns(
        {
            "group_count": F.count(F.lit(1)).over(w),
            "group_min": F.min(col).over(w),
            "group_max": F.max(col).over(w),
            "group_mean": (F.sum(col).over(w) / F.count(col).over(w)).cast("double"),
            "group_stddev": F.stddev_samp(col).over(w),
        }
    )


def approx_quartiles(df: DataFrame, cols=RATE_COLUMNS, by=SERIES_YEAR, accuracy: int = 10000) -> DataFrame:
    """Per group and column: exact count and approximate quartiles (observed values).

    Uses Spark's quantile sketch; the rank error is at most ``n / accuracy``
    and memory per group is bounded by ``accuracy``, whatever the group size.
    """
    probs = [0.25, 0.5, 0.75]
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.percentile_approx(c, probs, accuracy).alias(f"{c}__q") for c in cols],
    )
    structs = [
        F.struct(
            F.lit(c).alias("rate_column"),
            F.col("observations"),
            F.col(f"{c}__q")[0].alias("q1"),
            F.col(f"{c}__q")[1].alias("median"),
            F.col(f"{c}__q")[2].alias("q3"),
        )
        for c in cols
    ]
    return _unpivot_structs(g, by, structs)


def approx_distinct_keys(df: DataFrame, by=("source_id",), keys=("rate_date", "currency"), rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count and a HyperLogLog estimate of distinct keys, capped at the rows."""
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*keys), rsd).alias("_approx"),
    )
    return g.select(*by, "rows", F.least(F.col("_approx"), F.col("rows")).alias("approx_keys"))
