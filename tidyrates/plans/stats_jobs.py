"""Statistics jobs over the prepared quotes: descriptions, medians, fences and spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.config import RATE_COLUMNS, CleaningConfig
from tidyrates.functions.numeric import row_spread
from tidyrates.operators import outliers, stats, summaries
from tidyrates.plans.stages import OUTLIER_SQL, STAGES_SQL, QuoteStages, _quartile_sql
from tidyrates.sources.sinks import materialize, run_dir

DEFAULT = CleaningConfig()
_SY = "source_id, currency, rate_year"


def _stages(spark, data_dir, config=DEFAULT) -> QuoteStages:
    return QuoteStages.from_folder(spark, data_dir, config)


def _per_column_sql(select_for) -> str:
    """UNION ALL of one SELECT per rate column."""
    return "\nUNION ALL\n".join(select_for(c) for c in RATE_COLUMNS)


def describe_rates_by_year(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series, year and rate column: count, extremes, mean, exact quartiles, stddev."""
    return stats.describe_by(_stages(spark, data_dir, config).prepared)


DESCRIBE_RATES_BY_YEAR_SQL = STAGES_SQL + ",\ng AS (SELECT " + _SY + ", count(*) AS n, " + ", ".join(
    f"min({c}) AS {c}_min, max({c}) AS {c}_max, avg(CAST({c} AS DOUBLE)) AS {c}_mean, "
    f"list_sort(list({c})) AS {c}_v, stddev_samp(CAST({c} AS DOUBLE)) AS {c}_sd"
    for c in RATE_COLUMNS
) + " FROM prepared GROUP BY ALL)\n" + _per_column_sql(
    lambda c: f"SELECT {_SY}, '{c}' AS rate_column, n AS observations, {c}_min AS min_rate, {c}_max AS max_rate, "
    f"{c}_mean AS mean_rate, CAST({_quartile_sql(c + '_v', 'n', '0.25')} AS DOUBLE) AS q1, "
    f"CAST({_quartile_sql(c + '_v', 'n', '0.5')} AS DOUBLE) AS median, "
    f"CAST({_quartile_sql(c + '_v', 'n', '0.75')} AS DOUBLE) AS q3, {c}_sd AS stddev FROM g"
)


def median_spread_by_year(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series and year: the median of each rate and how far they lie apart."""
    return stats.median_spread(_stages(spark, data_dir, config).prepared)


MEDIAN_SPREAD_BY_YEAR_SQL = STAGES_SQL + f""",
g AS (SELECT {_SY}, count(*) AS n, list_sort(list(buying_rate)) AS vb, list_sort(list(central_rate)) AS vc,
             list_sort(list(selling_rate)) AS vs FROM prepared GROUP BY ALL),
m AS (SELECT {_SY}, n, {_quartile_sql('vb', 'n', '0.5')} AS mb, {_quartile_sql('vc', 'n', '0.5')} AS mc,
             {_quartile_sql('vs', 'n', '0.5')} AS ms FROM g)
SELECT {_SY}, n AS observations, CAST(mb AS DOUBLE) AS median_buying, CAST(mc AS DOUBLE) AS median_central,
       CAST(ms AS DOUBLE) AS median_selling,
       CAST(floor(abs(3 * mb - (mb + mc + ms)) / 3) + floor(abs(3 * mc - (mb + mc + ms)) / 3)
            + floor(abs(3 * ms - (mb + mc + ms)) / 3) AS BIGINT) AS min_distance
FROM m"""


def rank_median_by_year(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series and year: rank-based median of the central rate, the legacy pick and moments."""
    return stats.rank_median(_stages(spark, data_dir, config).prepared)


RANK_MEDIAN_BY_YEAR_SQL = STAGES_SQL + f""",
g AS (SELECT {_SY}, count(*) AS n, list_sort(list(central_rate)) AS v, avg(CAST(central_rate AS DOUBLE)) AS mean_rate,
             min(central_rate) AS min_rate, max(central_rate) AS max_rate,
             stddev_samp(CAST(central_rate AS DOUBLE)) AS sd FROM prepared GROUP BY ALL)
SELECT {_SY}, n AS datapoints,
       CAST((v[(n + 1) // 2] + v[(n + 2) // 2]) * 0.5 AS DECIMAL(38,6)) AS median,
       CASE WHEN (n - 1) // 2 >= 1 THEN v[(n - 1) // 2] END AS legacy_median,
       mean_rate, min_rate, max_rate, sd AS stddev
FROM g"""


def median_cont_vs_disc(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series and year: interpolated against observed median of the central rate."""
    return stats.median_cont_vs_disc(_stages(spark, data_dir, config).prepared)


MEDIAN_CONT_VS_DISC_SQL = STAGES_SQL + f"""
SELECT {_SY}, count(*) AS observations, quantile_cont(CAST(central_rate AS DOUBLE), 0.5) AS median_cont,
       quantile_disc(central_rate, 0.5) AS median_disc
FROM prepared GROUP BY ALL"""


def quotes_with_group_stats(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Every prepared quote with its series-year count, extremes, mean and stddev of the central rate."""
    rows = _stages(spark, data_dir, config).prepared_by_series
    return stats.attach_group_stats(rows).select(
        "quote_id", "source_id", "currency", "rate_year", "central_rate",
        "group_count", "group_min", "group_max", "group_mean", "group_stddev",
    )


QUOTES_WITH_GROUP_STATS_SQL = STAGES_SQL + f"""
SELECT quote_id, {_SY}, central_rate, count(*) OVER w AS group_count, min(central_rate) OVER w AS group_min,
       max(central_rate) OVER w AS group_max, avg(CAST(central_rate AS DOUBLE)) OVER w AS group_mean,
       stddev_samp(CAST(central_rate AS DOUBLE)) OVER w AS group_stddev
FROM prepared WINDOW w AS (PARTITION BY {_SY})"""


def iqr_fences(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series, year and rate column: exact quartiles, IQR and fences."""
    by = ("source_id", "currency", "rate_year")
    f = outliers.quartile_fences(_stages(spark, data_dir, config).prepared, RATE_COLUMNS, by, config.fence_k)
    structs = [
        F.struct(
            F.lit(c).alias("rate_column"),
            *[F.col(f"{c}_{s}").cast("double").alias(n) for s, n in
              (("q1", "q1"), ("q3", "q3"), ("iqr", "iqr"), ("lo", "lower_fence"), ("hi", "upper_fence"))],
        )
        for c in RATE_COLUMNS
    ]
    return f.select(*by, F.inline(F.array(*structs)))


IQR_FENCES_SQL = OUTLIER_SQL + "\n" + _per_column_sql(
    lambda c: f"SELECT {_SY}, '{c}' AS rate_column, CAST({c[0]}1 AS DOUBLE) AS q1, CAST({c[0]}3 AS DOUBLE) AS q3, "
    f"CAST({c[0]}3 - {c[0]}1 AS DOUBLE) AS iqr, CAST({c[0]}lo AS DOUBLE) AS lower_fence, "
    f"CAST({c[0]}hi AS DOUBLE) AS upper_fence FROM fences"
)


def fence_breaches(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Every prepared quote rate strictly outside its series-year fences, with the quote's spread."""
    rows = outliers.attach_fences(_stages(spark, data_dir, config).prepared_by_series, RATE_COLUMNS, config.fence_k)
    rows = rows.withColumn("spread", row_spread(RATE_COLUMNS))
    structs = [
        F.struct(
            F.lit(c).alias("rate_column"),
            F.col(c).alias("value"),
            F.col(f"{c}_lo").cast("double").alias("lower_fence"),
            F.col(f"{c}_hi").cast("double").alias("upper_fence"),
            outliers.outside_fence(c).alias("_out"),
        )
        for c in RATE_COLUMNS
    ]
    return (
        rows.select("quote_id", "rate_year", "spread", F.inline(F.array(*structs)))
        .filter(F.col("_out"))
        .select("quote_id", "rate_column", "rate_year", "value", "lower_fence", "upper_fence", "spread")
    )


FENCE_BREACHES_SQL = OUTLIER_SQL + "\n" + _per_column_sql(
    lambda c: f"SELECT quote_id, '{c}' AS rate_column, rate_year, {c} AS value, CAST({c[0]}lo AS DOUBLE) AS lower_fence, "
    f"CAST({c[0]}hi AS DOUBLE) AS upper_fence, spread FROM marked WHERE out_{c[0]}"
)


def rate_spread(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per prepared quote: how far its three rates lie from their own mean, in whole units."""
    return _stages(spark, data_dir, config).prepared.select("quote_id", row_spread(RATE_COLUMNS).alias("spread"))


RATE_SPREAD_SQL = OUTLIER_SQL + "\nSELECT quote_id, spread FROM marked"


def outlier_flags_by_column(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """(quote, rate column) pairs flagged by outlier detection, each once."""
    flagged = _stages(spark, data_dir, config).flagged
    return flagged.select("quote_id", F.explode("flagged_columns").alias("rate_column"))


OUTLIER_FLAGS_BY_COLUMN_SQL = OUTLIER_SQL + "\n" + _per_column_sql(
    lambda c: f"SELECT quote_id, '{c}' AS rate_column FROM flagged WHERE spread > 0 AND out_{c[0]}"
)


def neighbour_means(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per prepared quote: the exact mean of the previous and next quote of each rate in its series."""
    rows = _stages(spark, data_dir, config).prepared_by_series
    fallback = {c: config.fallback_for(c) for c in RATE_COLUMNS}
    out = outliers.neighbour_means(rows, RATE_COLUMNS, fallback)
    return out.select("quote_id", *[f"mean_{c}" for c in RATE_COLUMNS])


NEIGHBOUR_MEANS_SQL = OUTLIER_SQL + """
SELECT quote_id, CAST(mb AS DECIMAL(19,5)) AS mean_buying_rate, CAST(mc AS DECIMAL(19,5)) AS mean_central_rate,
       CAST(ms AS DECIMAL(19,5)) AS mean_selling_rate
FROM neighbours"""


def approx_quartiles_by_year(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series, year and rate column: approximate quartiles with bounded rank error."""
    return stats.approx_quartiles(_stages(spark, data_dir, config).prepared)


def approx_distinct_keys(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per source: labelled rows and an estimate of its distinct (day, currency) keys."""
    return stats.approx_distinct_keys(_stages(spark, data_dir, config).labelled)


def rolling_change_quantiles(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None, months: int = 12) -> DataFrame:
    """How strongly each currency moves from quote to quote, over each month and the months before it.

    The monthly summaries are written, so that other spans can be answered without the quotes.
    """
    changes = summaries.monthly_changes(QuoteStages.from_folder(spark, data_dir, config).cleaned)
    return summaries.change_quantiles(materialize(spark, changes, f"{run_dir(spark, 'monthly_changes', out_dir)}/summaries"), months)
