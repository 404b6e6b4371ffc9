"""Report jobs over the cleaned quotes: monthly means, annual changes and series summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.config import CleaningConfig
from tidyrates.operators import timeseries
from tidyrates.plans.stages import OUTLIER_SQL, QuoteStages
from tidyrates.sources.extract import read_table
from tidyrates.sources.sinks import export_tsv, materialize, run_dir

DEFAULT = CleaningConfig()


def _prepared(spark: SparkSession, data_dir: str, config: CleaningConfig) -> DataFrame:
    """The quotes before outlier repair, which changes rates only: enough for reports on dates and counts."""
    return QuoteStages.from_folder(spark, data_dir, config).prepared


def monthly_rates(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, cleaned: str | None = None) -> DataFrame:
    """Monthly mean rates per series from the cleaned quotes (not exported).

    ``cleaned`` is the path of a table that the cleaning job has written; without it,
    the extract is cleaned here.
    """
    quotes = spark.read.parquet(cleaned) if cleaned else QuoteStages.from_folder(spark, data_dir, config).cleaned
    return timeseries.monthly_average(quotes)


def _exported(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` once, export it from there as tab-separated text, and return the written rows."""
    folder = run_dir(spark, job, out_dir)
    report = materialize(spark, df, f"{folder}/report")
    export_tsv(report, f"{folder}/export")
    return report


def monthly_average_rates(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None,
                          cleaned: str | None = None) -> DataFrame:
    """Monthly mean buying, central and selling rates per series, truncated to 6 places, exported."""
    return _exported(spark, monthly_rates(spark, data_dir, config, cleaned), "monthly_average_rates", out_dir)


MONTHLY_AVERAGE_RATES_SQL = OUTLIER_SQL + "\nSELECT * FROM monthly"


def period_end_rates(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Monthly means of each December before the extraction year and of the extraction month."""
    return timeseries.period_end_rows(monthly_rates(spark, data_dir, config), config.as_of)


PERIOD_END_RATES_SQL = OUTLIER_SQL + "\nSELECT * FROM period_end"


def annual_change_report(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None,
                         cleaned: str | None = None) -> DataFrame:
    """Year-end mean central rate per series and its change against the previous kept year-end."""
    report = timeseries.change_report(monthly_rates(spark, data_dir, config, cleaned), config.as_of)
    return _exported(spark, report, "annual_change_report", out_dir)


def _pct_sql(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,18)) * 100, 2) AS DECIMAL(38,2)) || '%'"


ANNUAL_CHANGE_REPORT_SQL = OUTLIER_SQL + f""",
lagged AS (SELECT *, lag(avg_central_rate) OVER (PARTITION BY source_id, currency ORDER BY rate_year) AS prev
           FROM period_end),
ch AS (SELECT *, CASE WHEN prev <> 0 THEN (CAST(avg_central_rate AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) END AS change_rate,
              CASE WHEN prev <> 0 THEN CAST(avg_central_rate - prev AS DECIMAL(38,6)) END AS diff FROM lagged)
SELECT source_id, currency, rate_year, month_num, avg_central_rate, change_rate,
       {_pct_sql("change_rate")} AS change_text
FROM ch"""


def annual_reciprocal_change_report(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None,
                                    cleaned: str | None = None) -> DataFrame:
    """Reciprocal of the year-end mean central rate per series and its change."""
    report = timeseries.reciprocal_change_report(monthly_rates(spark, data_dir, config, cleaned), config.as_of)
    return _exported(spark, report, "annual_reciprocal_change_report", out_dir)


ANNUAL_RECIPROCAL_CHANGE_REPORT_SQL = OUTLIER_SQL + f""",
r AS (SELECT *, CASE WHEN avg_central_rate <> 0 THEN 1 / CAST(avg_central_rate AS DOUBLE) END AS reciprocal_rate
      FROM period_end),
lagged AS (SELECT *, lag(reciprocal_rate) OVER (PARTITION BY source_id, currency ORDER BY rate_year) AS prev FROM r),
ch AS (SELECT *, CASE WHEN prev <> 0 THEN (reciprocal_rate - prev) / prev END AS change_rate FROM lagged)
SELECT source_id, currency, rate_year, month_num, reciprocal_rate, change_rate,
       {_pct_sql("change_rate")} AS change_text
FROM ch"""


def series_sequence(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, view: str = "series_sequence") -> DataFrame:
    """Cleaned quotes numbered within their series from newest to oldest, exposed as a view."""
    out = timeseries.sequence_rows(_prepared(spark, data_dir, config)).select(
        "quote_id", "source_id", "currency", "rate_date", "seq"
    )
    out.createOrReplaceTempView(view)
    return spark.table(view)


SERIES_SEQUENCE_SQL = OUTLIER_SQL + """
SELECT quote_id, source_id, currency, rate_date,
       row_number() OVER (PARTITION BY source_id, currency ORDER BY rate_date DESC) AS seq
FROM cleaned"""


def stale_series(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series: last cleaned date and business days it lags the extraction day."""
    return timeseries.stale_series(_prepared(spark, data_dir, config), config.as_of)


STALE_SERIES_SQL = OUTLIER_SQL + """
SELECT source_id, currency, last_date,
       CAST((SELECT count(*) FROM range(last_date + INTERVAL 1 DAY, DATE '2024-07-13', INTERVAL 1 DAY) t(d)
             WHERE dayofweek(d) BETWEEN 1 AND 5) AS INTEGER) AS business_days_behind
FROM (SELECT source_id, currency, max(rate_date) AS last_date FROM cleaned GROUP BY ALL) s"""


def region_year_coverage(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per source region and year: sources, series and cleaned quotes.

    Quotes are first reduced to one row per (source, currency, year) with its
    count, so the join with the source records moves aggregates, not quotes.
    """
    quotes = _prepared(spark, data_dir, config)
    per_series = quotes.groupBy("source_id", "currency", "rate_year").agg(F.count(F.lit(1)).alias("_n"))
    sources = read_table(spark, data_dir, "rate_sources").select("source_id", "region")
    joined = per_series.join(sources, "source_id", "inner")
    return joined.groupBy("region", "rate_year").agg(
        F.count_distinct("source_id").alias("sources"),
        F.count_distinct("source_id", "currency").alias("series"),
        F.sum("_n").cast("bigint").alias("observations"),
    )


REGION_YEAR_COVERAGE_SQL = OUTLIER_SQL + """
SELECT s.region, c.rate_year, count(DISTINCT c.source_id) AS sources,
       count(DISTINCT (c.source_id, c.currency)) AS series, count(*) AS observations
FROM cleaned c JOIN rate_sources s USING (source_id) GROUP BY s.region, c.rate_year"""


def series_gap_report(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per cleaned series: span, quoted days, business days missing inside the span, longest gap.

    Complements the coverage counts: a source outage shows as a long gap even
    when every month of the year holds some quotes.
    """
    return timeseries.series_gaps(_prepared(spark, data_dir, config))


SERIES_GAP_REPORT_SQL = OUTLIER_SQL + """,
seq AS (SELECT source_id, currency, rate_date,
               lag(rate_date) OVER (PARTITION BY source_id, currency ORDER BY rate_date) AS prev FROM cleaned),
g AS (SELECT *, CASE WHEN prev IS NOT NULL THEN
        (SELECT count(*) FROM range(prev + INTERVAL 1 DAY, rate_date, INTERVAL 1 DAY) t(d) WHERE dayofweek(d) BETWEEN 1 AND 5)
      END AS gap FROM seq)
SELECT source_id, currency, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS quoted_days,
       coalesce(sum(gap), 0) AS missing_business_days, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY source_id, currency"""
