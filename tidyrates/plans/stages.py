"""The stages of the cleaning job, as lazily built DataFrames.

    raw -> loaded -> dated -> labelled -> unique -> repaired -> prepared -> cleaned

* loaded: every required field present.
* dated: not on a dropped weekday and not after ``as_of``.
* labelled: standard currency labels; labels under ``min_label_share`` of the
  dated rows removed.
* unique: one row per (source, day, currency), the lowest ``quote_id``.
* repaired: stored year and month name rewritten from the date where they disagree.
* prepared: calendar years under ``min_year_share`` of the repaired rows removed.
* cleaned: outliers repaired with the mean of their neighbours.

Shuffles: the label and year shares are small aggregates; deduplication
shuffles rows on the key, each map task sending only its first row per key; the prepared rows are then hash-partitioned by series, and
fences, neighbours, monthly means and per-series reports add no exchange on
other keys (the fence aggregate reads a column-pruned copy of that shuffle).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_COLUMNS, SERIES, CleaningConfig
from tidyrates.operators import cleaning, outliers
from tidyrates.sources.extract import loaded_rows, null_rows, read_extract


class QuoteStages:
    """All stages of the cleaning job over one extract."""

    def __init__(self, extract: DataFrame, config: CleaningConfig = CleaningConfig()):
        self.raw = extract
        self.config = config

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, config: CleaningConfig = CleaningConfig()):
        return cls(read_extract(spark, data_dir), config)

    @cached_property
    def quarantined(self) -> DataFrame:
        return null_rows(self.raw)

    @cached_property
    def loaded(self) -> DataFrame:
        return loaded_rows(self.raw)

    @cached_property
    def dated(self) -> DataFrame:
        c = self.config
        return cleaning.drop_invalid_dates(self.loaded, c.as_of, c.dropped_weekdays)

    @cached_property
    def standardized(self) -> DataFrame:
        """Dated rows with standard labels and the raw label kept as ``raw_currency``."""
        return cleaning.standardize_labels(self.dated, raw_col="raw_currency")

    @cached_property
    def kept_labels(self) -> DataFrame:
        """Standard labels holding at least the minimum share of dated rows (a bounded set).

        Rows are counted by raw label first, so that each label is standardized once, not once a row.
        """
        raw = self.dated.groupBy("currency").agg(F.count(F.lit(1)).alias("_n"))
        counts = cleaning.standardize_labels(raw).groupBy("currency").agg(F.sum("_n").alias("_n"))
        return F.broadcast(cleaning.kept_from_counts(counts, "currency", "_n", self.config.min_label_share))

    @cached_property
    def labelled(self) -> DataFrame:
        return _with_kept(self.standardized, F.col("currency"), self.kept_labels).select(*QUOTE_COLUMNS)

    @cached_property
    def rare(self) -> DataFrame:
        """Dated rows dropped for a rare label, with their standard label."""
        return _with_kept(self.standardized, F.col("currency"), self.kept_labels, "left_anti").select(*QUOTE_COLUMNS)

    @cached_property
    def key_firsts(self) -> DataFrame:
        """One row per (source, day, currency) key with the lowest quote_id."""
        return cleaning.first_of_key(self.labelled)

    @cached_property
    def keyed(self) -> DataFrame:
        """Labelled rows with ``kept_quote_id``, the lowest quote_id of their key."""
        return cleaning.with_first_of_key(self.labelled, firsts=self.key_firsts).select(*QUOTE_COLUMNS, "kept_quote_id")

    @cached_property
    def unique(self) -> DataFrame:
        return cleaning.first_per_key(self.labelled)

    @cached_property
    def duplicates(self) -> DataFrame:
        """Labelled rows removed by deduplication, with the kept row's id."""
        return self.keyed.filter(F.col("quote_id") != F.col("kept_quote_id"))

    @cached_property
    def repaired(self) -> DataFrame:
        return cleaning.repair_calendar(self.unique)

    @cached_property
    def key_counts(self) -> DataFrame:
        """Number of keys by standard label and calendar year (``_year``).

        A month has 31 days at most, so a series' keys of a month are the bits of one
        number, and far fewer rows than keys are shuffled.
        """
        day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("rate_date") - 1)
        months = self.labelled.groupBy(*SERIES, F.trunc("rate_date", "month").alias("_month")).agg(F.bit_or(day).alias("_days"))
        return months.groupBy("currency", F.year("_month").alias("_year")).agg(F.sum(F.bit_count("_days")).alias("_n"))

    @cached_property
    def kept_years(self) -> DataFrame:
        """Calendar years holding at least the minimum share of the repaired rows, which are one per key."""
        counts = self.key_counts.groupBy("_year").agg(F.sum("_n").alias("_n"))
        kept = cleaning.kept_from_counts(counts, "_year", "_n", self.config.min_year_share)
        return F.broadcast(kept)

    @cached_property
    def prepared(self) -> DataFrame:
        return _with_kept(self.repaired, F.year("rate_date"), self.kept_years)

    @cached_property
    def currencies(self) -> DataFrame:
        """Distinct standard labels of the prepared rows, without preparing the rows.

        A label is left if one of its keys lies in a kept year.  The key counts have at
        most 1 / ``min_label_share`` rows a calendar year, and the shares of the years
        are sums over them.
        """
        shares = self.key_counts.withColumns({"_in_year": F.sum("_n").over(Window.partitionBy("_year")), "_total": F.sum("_n").over(Window.partitionBy())})
        return shares.filter(cleaning.share_at_least(F.col("_in_year"), F.col("_total"), self.config.min_year_share)).select("currency").distinct()

    @cached_property
    def sparse(self) -> DataFrame:
        """Repaired rows dropped because their year is sparse."""
        return _with_kept(self.repaired, F.year("rate_date"), self.kept_years, "left_anti")

    def pin(self, name: str, df: DataFrame) -> "QuoteStages":
        """Use ``df`` (for instance a written and re-read table) as stage ``name``.

        Pinning ``keyed`` also derives the unique rows and the key counts
        from it, so later stages read the pinned table instead of the extract.
        Pinning ``key_counts`` derives the kept labels from them: each has a key.
        """
        self.__dict__[name] = df
        if name == "keyed":
            firsts = df.filter(F.col("quote_id") == F.col("kept_quote_id"))
            self.__dict__["unique"] = firsts.select(*QUOTE_COLUMNS)
            self.__dict__["key_counts"] = firsts.groupBy("currency", F.year("rate_date").alias("_year")).agg(F.count(F.lit(1)).alias("_n"))
        if name == "key_counts":
            self.__dict__["kept_labels"] = F.broadcast(df.select("currency").distinct())
        return self

    @cached_property
    def prepared_by_series(self) -> DataFrame:
        return outliers.by_series(self.prepared)

    @cached_property
    def outlier_pass(self) -> DataFrame:
        """Prepared rows after one detection and repair round, with the flags and old rates."""
        return outliers.detect_and_repair(self.prepared_by_series, self.config)

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.outlier_pass.select(*QUOTE_COLUMNS)

    @cached_property
    def flagged(self) -> DataFrame:
        """Prepared rows flagged as outliers, with spread and flagged columns."""
        return outliers.mark_outliers(
            self.prepared_by_series, self.config.outlier_columns, self.config.fence_k
        ).filter(F.col("is_outlier"))


def _with_kept(rows: DataFrame, value: Column, kept: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``value`` is in the one column of ``kept``, or with ``left_anti`` those whose value is not.

    No value is null here.  A plain comparison would still drop nulls from the counts
    behind ``kept`` and not from their total, so both would be computed from the extract.
    """
    return rows.join(kept.toDF("_kept"), value.eqNullSafe(F.col("_kept")), how)


def _label_case(u: str) -> str:
    from tidyrates.functions.labels import CONTAINS_RULES, EXACT_ALIASES

    parts = ["CASE"]
    for variant, target in EXACT_ALIASES.items():
        parts.append(f"WHEN {u} = '{variant}' THEN '{target}'")
    for needle, target in CONTAINS_RULES:
        parts.append(f"WHEN contains({u}, '{needle}') THEN '{target}'")
    parts.append(f"ELSE {u} END")
    return " ".join(parts)


# DuckDB form of the stages with the default settings (as_of 2024-07-12, 1%
# shares); each query's SQL appends a final SELECT to this CTE chain.
STAGES_SQL = f"""
WITH loaded AS (
  SELECT * FROM rate_quotes
  WHERE rate_date IS NOT NULL AND currency IS NOT NULL AND rate_year IS NOT NULL
    AND rate_month IS NOT NULL AND buying_rate IS NOT NULL AND central_rate IS NOT NULL
    AND selling_rate IS NOT NULL
),
dated AS (
  SELECT * FROM loaded WHERE dayofweek(rate_date) <> 0 AND rate_date <= DATE '2024-07-12'
),
loaded_std AS (
  SELECT quote_id, source_id, rate_date, {_label_case("u")} AS currency
  FROM (SELECT *, upper(trim(currency, ' ')) AS u FROM loaded) s
),
standardized AS (
  SELECT quote_id, source_id, rate_date, {_label_case("u")} AS currency, rate_year, rate_month,
         buying_rate, central_rate, selling_rate, captured_at, raw_currency
  FROM (SELECT *, currency AS raw_currency, upper(trim(currency, ' ')) AS u FROM dated) s
),
labelled AS (
  SELECT * EXCLUDE (raw_currency) FROM standardized
  WHERE currency IN (SELECT currency FROM standardized GROUP BY currency
                     HAVING count(*) * 100 >= (SELECT count(*) FROM standardized))
),
uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, rate_date, currency ORDER BY quote_id) AS rn
    FROM labelled) t
  WHERE rn = 1
),
repaired AS (
  SELECT quote_id, source_id, rate_date, currency,
         CAST(CASE WHEN bad THEN year(rate_date) ELSE rate_year END AS INTEGER) AS rate_year,
         CASE WHEN bad THEN monthname(rate_date) ELSE rate_month END AS rate_month,
         buying_rate, central_rate, selling_rate, captured_at
  FROM (SELECT *, (rate_year <> year(rate_date) OR upper(rate_month) <> upper(monthname(rate_date))) AS bad
        FROM uniq) t
),
prepared AS (
  SELECT * FROM repaired WHERE year(rate_date) IN (
    SELECT year(rate_date) FROM repaired GROUP BY 1
    HAVING count(*) * 100 >= (SELECT count(*) FROM repaired))
)"""


def _quartile_sql(arr: str, n: str, p: str) -> str:
    pos = f"(({n} - 1) * CAST({p} AS DECIMAL(4,2)))"
    lo = f"CAST(floor({pos}) AS INTEGER)"
    return (
        f"({arr}[{lo} + 1] + ({pos} - floor({pos})) * "
        f"({arr}[least({lo} + 2, {n})] - {arr}[{lo} + 1]))"
    )


def _trunc_mean_sql(c: str) -> str:
    """DuckDB: mean truncated to 6 places, in integer arithmetic on the unscaled sum."""
    return (
        f"CAST(CAST(CAST(sum({c}) * 10000 AS HUGEINT) * 100 // count({c}) AS DECIMAL(30,0)) "
        f"* CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))"
    )


# Exact series-year fences and the outlier flags of every prepared row.
OUTLIER_SQL = (
    STAGES_SQL
    + f""",
fence_groups AS (
  SELECT source_id, currency, rate_year, count(*) AS n,
         list_sort(list(buying_rate)) AS vb, list_sort(list(central_rate)) AS vc,
         list_sort(list(selling_rate)) AS vs
  FROM prepared GROUP BY source_id, currency, rate_year
),
quartiles AS (
  SELECT source_id, currency, rate_year,
         {_quartile_sql("vb", "n", "0.25")} AS b1, {_quartile_sql("vb", "n", "0.75")} AS b3,
         {_quartile_sql("vc", "n", "0.25")} AS c1, {_quartile_sql("vc", "n", "0.75")} AS c3,
         {_quartile_sql("vs", "n", "0.25")} AS s1, {_quartile_sql("vs", "n", "0.75")} AS s3
  FROM fence_groups
),
fences AS (
  SELECT *, b1 - 1.5 * (b3 - b1) AS blo, b3 + 1.5 * (b3 - b1) AS bhi,
            c1 - 1.5 * (c3 - c1) AS clo, c3 + 1.5 * (c3 - c1) AS chi,
            s1 - 1.5 * (s3 - s1) AS slo, s3 + 1.5 * (s3 - s1) AS shi
  FROM quartiles
),
marked AS (
  SELECT p.*, f.blo, f.bhi, f.clo, f.chi, f.slo, f.shi,
    CAST(floor(abs(3 * buying_rate - (buying_rate + central_rate + selling_rate)) / 3)
       + floor(abs(3 * central_rate - (buying_rate + central_rate + selling_rate)) / 3)
       + floor(abs(3 * selling_rate - (buying_rate + central_rate + selling_rate)) / 3) AS BIGINT) AS spread,
    (buying_rate < blo OR buying_rate > bhi) AS out_b,
    (central_rate < clo OR central_rate > chi) AS out_c,
    (selling_rate < slo OR selling_rate > shi) AS out_s
  FROM prepared p JOIN fences f USING (source_id, currency, rate_year)
),
flagged AS (
  SELECT *, list_filter([CASE WHEN out_b THEN 'buying_rate' END, CASE WHEN out_c THEN 'central_rate' END,
                         CASE WHEN out_s THEN 'selling_rate' END], lambda x: x IS NOT NULL) AS flagged_columns,
         (spread > 0 AND (out_b OR out_c OR out_s)) AS is_outlier
  FROM marked
),
neighbours AS (
  SELECT *,
    (coalesce(lag(buying_rate) OVER w, buying_rate) + coalesce(lead(buying_rate) OVER w, buying_rate)) * 0.5 AS mb,
    (coalesce(lag(central_rate) OVER w, central_rate) + coalesce(lead(central_rate) OVER w, central_rate)) * 0.5 AS mc,
    (coalesce(lag(selling_rate) OVER w, central_rate) + coalesce(lead(selling_rate) OVER w, central_rate)) * 0.5 AS ms
  FROM flagged
  WINDOW w AS (PARTITION BY source_id, currency ORDER BY rate_date)
),
cleaned AS (
  SELECT quote_id, source_id, rate_date, currency, rate_year, rate_month,
         CASE WHEN is_outlier THEN CAST(round(mb, 4) AS DECIMAL(18,4)) ELSE buying_rate END AS buying_rate,
         CASE WHEN is_outlier THEN CAST(round(mc, 4) AS DECIMAL(18,4)) ELSE central_rate END AS central_rate,
         CASE WHEN is_outlier THEN CAST(round(ms, 4) AS DECIMAL(18,4)) ELSE selling_rate END AS selling_rate,
         captured_at
  FROM neighbours
),
monthly AS (
  SELECT source_id, currency, CAST(year(rate_date) AS INTEGER) AS rate_year,
         CAST(month(rate_date) AS INTEGER) AS month_num, count(*) AS observations,
         {_trunc_mean_sql('buying_rate')} AS avg_buying_rate,
         {_trunc_mean_sql('central_rate')} AS avg_central_rate,
         {_trunc_mean_sql('selling_rate')} AS avg_selling_rate
  FROM cleaned GROUP BY ALL
),
period_end AS (
  SELECT * FROM monthly WHERE (month_num = 12 AND rate_year < 2024) OR (rate_year = 2024 AND month_num = 7)
)"""
)
