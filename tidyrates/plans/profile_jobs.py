"""Profiling jobs: dates, weekdays, labels, keys and calendar fields of the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_COLUMNS, CleaningConfig
from tidyrates.functions.calendar import month_name
from tidyrates.operators import cleaning, profiling, tables, timeseries
from tidyrates.plans.stages import STAGES_SQL, QuoteStages
from tidyrates.sources.extract import read_extract
from tidyrates.sources.sinks import materialize, run_dir

DEFAULT = CleaningConfig()
_COLS = ", ".join(QUOTE_COLUMNS)


def _stages(spark, data_dir, config=DEFAULT) -> QuoteStages:
    return QuoteStages.from_folder(spark, data_dir, config)


def future_rows(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Loaded quotes dated after the extraction day."""
    return profiling.future_rows(_stages(spark, data_dir, config).loaded, config.as_of)


FUTURE_ROWS_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM loaded WHERE rate_date > DATE '2024-07-12'"


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest quote date and the loaded row count."""
    return profiling.date_range(_stages(spark, data_dir).loaded)


DATE_RANGE_SQL = STAGES_SQL + "\nSELECT min(rate_date) AS min_date, max(rate_date) AS max_date, count(*) AS rows FROM loaded"


def _pct_sql(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,18)) * 100, 2) AS DECIMAL(38,2)) || '%'"


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded quotes per weekday with their share, exposing weekend rows."""
    return profiling.weekday_profile(_stages(spark, data_dir).loaded)


WEEKDAY_PROFILE_SQL = STAGES_SQL + f"""
SELECT weekday_name, weekday_num, observations, observations / total AS share,
       {_pct_sql("CAST(observations AS DECIMAL(20,0)) / CAST(total AS DECIMAL(20,0))")} AS share_text
FROM (SELECT dayname(rate_date) AS weekday_name, CAST(dayofweek(rate_date) + 1 AS INTEGER) AS weekday_num,
             count(*) AS observations, sum(count(*)) OVER () AS total
      FROM loaded GROUP BY ALL) t"""


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw label of the loaded quotes with its length and count."""
    return profiling.label_profile(_stages(spark, data_dir).loaded)


LABEL_PROFILE_SQL = STAGES_SQL + """
SELECT currency, CAST(length(rtrim(currency, ' ')) AS INTEGER) AS char_length, count(*) AS observations
FROM loaded GROUP BY currency"""


def category_share(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Dated quotes per standard label with their share, to pick rare labels."""
    return profiling.category_share(_stages(spark, data_dir, config).standardized)


CATEGORY_SHARE_SQL = STAGES_SQL + f"""
SELECT currency, observations, observations / total AS share,
       {_pct_sql("CAST(observations AS DECIMAL(20,0)) / CAST(total AS DECIMAL(20,0))")} AS share_text
FROM (SELECT currency, count(*) AS observations, sum(count(*)) OVER () AS total
      FROM standardized GROUP BY currency) t"""


def label_repair_map(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Raw to standard label pairs with counts and whether the label survives."""
    return profiling.label_repair_map(_stages(spark, data_dir, config).standardized, config.min_label_share)


LABEL_REPAIR_MAP_SQL = STAGES_SQL + """
SELECT raw_currency, currency, count(*) AS observations,
       currency IN (SELECT currency FROM labelled) AS kept
FROM standardized GROUP BY raw_currency, currency"""


def key_uniqueness(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Labelled row count against the number of distinct (source, day, currency) keys."""
    return profiling.key_uniqueness(_stages(spark, data_dir, config).labelled)


KEY_UNIQUENESS_SQL = STAGES_SQL + """
SELECT 'Total' AS category, count(*) AS count FROM labelled
UNION ALL
SELECT 'Distinct', count(*) FROM (SELECT DISTINCT source_id, rate_date, currency FROM labelled) t"""


def duplicate_rows(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Repeated quotes that deduplication removes, with the quote kept in their place."""
    return profiling.duplicate_rows(_stages(spark, data_dir, config).labelled)


DUPLICATE_ROWS_SQL = STAGES_SQL + """
SELECT l.quote_id, l.source_id, l.rate_date, l.currency, u.quote_id AS kept_quote_id,
       (l.buying_rate = u.buying_rate AND l.central_rate = u.central_rate AND l.selling_rate = u.selling_rate) AS same_rates
FROM labelled l JOIN uniq u USING (source_id, rate_date, currency) WHERE l.quote_id <> u.quote_id"""


def top_percent_rows(spark: SparkSession, data_dir: str, pct: float = 10) -> DataFrame:
    """The first ``pct`` percent of extract rows by quote_id (count rounded up)."""
    return tables.top_percent(read_extract(spark, data_dir), pct, "quote_id")


TOP_PERCENT_ROWS_SQL = f"""
SELECT {_COLS} FROM (SELECT *, row_number() OVER (ORDER BY quote_id) AS rn FROM rate_quotes) t
WHERE rn <= ceil((SELECT count(*) FROM rate_quotes) * 10 / 100)"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every distinct loaded quote date."""
    return profiling.calendar_features(_stages(spark, data_dir).loaded)


CALENDAR_FEATURES_SQL = STAGES_SQL + """
SELECT rate_date, CAST(year(rate_date) AS INTEGER) AS year, CAST(month(rate_date) AS INTEGER) AS month_num,
       monthname(rate_date) AS month_name, CAST(dayofweek(rate_date) + 1 AS INTEGER) AS weekday_num,
       dayname(rate_date) AS weekday_name,
       CAST((dayofyear(rate_date) + dayofweek(date_trunc('year', rate_date)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       strftime(rate_date, '%Y-%m') AS year_month
FROM (SELECT DISTINCT rate_date FROM loaded) t"""


def calendar_mismatches(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Unique quotes whose stored year or month disagrees with the date, written as an audit table."""
    out = profiling.calendar_mismatches(_stages(spark, data_dir, config).unique)
    return materialize(spark, out, f"{run_dir(spark, 'calendar_mismatches', out_dir)}/inconsistent")


CALENDAR_MISMATCHES_SQL = STAGES_SQL + """
SELECT quote_id, rate_date, currency, CAST(rate_year AS INTEGER) AS rate_year,
       CAST(year(rate_date) AS INTEGER) AS derived_year, rate_month, monthname(rate_date) AS derived_month
FROM uniq WHERE rate_year <> year(rate_date) OR upper(rate_month) <> upper(monthname(rate_date))"""


def consistency_summary(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Counts of unique quotes whose year and month agree with the date, and of the others."""
    return profiling.consistency_summary(_stages(spark, data_dir, config).unique)


CONSISTENCY_SUMMARY_SQL = STAGES_SQL + """
SELECT 'Inconsistent' AS category, count(*) FILTER (WHERE bad) AS count FROM
  (SELECT rate_year <> year(rate_date) OR upper(rate_month) <> upper(monthname(rate_date)) AS bad FROM uniq) t
UNION ALL
SELECT 'Consistent', count(*) FILTER (WHERE NOT bad) FROM
  (SELECT rate_year <> year(rate_date) OR upper(rate_month) <> upper(monthname(rate_date)) AS bad FROM uniq) t"""


def year_share_deviation(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per year of the repaired quotes: count, share, mean share and the gap to it."""
    return profiling.share_deviation(_stages(spark, data_dir, config).repaired, F.col("rate_year"), "rate_year")


YEAR_SHARE_DEVIATION_SQL = STAGES_SQL + """
SELECT rate_year, observations, observations / total AS share, 1.0 / groups AS mean_share,
       abs(observations / total - 1.0 / groups) AS abs_deviation
FROM (SELECT rate_year, count(*) AS observations, sum(count(*)) OVER () AS total, count(*) OVER () AS groups
      FROM repaired GROUP BY rate_year) t"""


def month_share_deviation(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per calendar month pooled over years: count, share, mean share and the gap to it."""
    prepared = _stages(spark, data_dir, config).prepared
    return profiling.share_deviation(prepared, month_name("rate_date"), "month_name")


MONTH_SHARE_DEVIATION_SQL = STAGES_SQL + """
SELECT month_name, observations, observations / total AS share, 1.0 / groups AS mean_share,
       abs(observations / total - 1.0 / groups) AS abs_deviation
FROM (SELECT monthname(rate_date) AS month_name, count(*) AS observations, sum(count(*)) OVER () AS total,
             count(*) OVER () AS groups
      FROM prepared GROUP BY 1) t"""


def period_counts(spark: SparkSession, data_dir: str, year: int = 2003, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Repaired quotes of one stored year, counted per ``yyyy-MM`` month."""
    return profiling.period_counts(_stages(spark, data_dir, config).repaired, year)


PERIOD_COUNTS_SQL = STAGES_SQL + """
SELECT strftime(rate_date, '%Y-%m') AS year_month, count(*) AS observations
FROM repaired WHERE rate_year = 2003 GROUP BY 1"""


def calendar_coverage(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series and year: quotes, distinct months and distinct Sunday-start weeks."""
    return profiling.calendar_coverage(_stages(spark, data_dir, config).prepared)


CALENDAR_COVERAGE_SQL = STAGES_SQL + """
SELECT source_id, currency, rate_year, count(*) AS data_points, count(DISTINCT month(rate_date)) AS months_observed,
       count(DISTINCT (dayofyear(rate_date) + dayofweek(date_trunc('year', rate_date)) - 1) // 7 + 1) AS weeks_observed
FROM prepared GROUP BY source_id, currency, rate_year"""


def latest_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` loaded quotes of every series, before any date filter."""
    loaded = cleaning.standardize_labels(_stages(spark, data_dir).loaded)
    return timeseries.latest_rows(loaded, n).select(
        "source_id", "currency", "seq", "quote_id", "rate_date", "central_rate"
    )


LATEST_ROWS_SQL = STAGES_SQL + """
SELECT source_id, std AS currency, CAST(seq AS INTEGER) AS seq, quote_id, rate_date, central_rate FROM (
  SELECT l.*, s.currency AS std, row_number() OVER (PARTITION BY l.source_id, s.currency
                                                     ORDER BY l.rate_date DESC, l.quote_id) AS seq
  FROM loaded l JOIN loaded_std s USING (quote_id)) t
WHERE seq <= 10"""
