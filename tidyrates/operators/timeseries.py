"""Resampling, sequencing and year-on-year reports for rate series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import RATE_COLUMNS, SERIES
from tidyrates.functions.calendar import business_days_between
from tidyrates.functions.numeric import percent_text, truncated_mean

MONTH_KEY = (*SERIES, "rate_year", "month_num")


def monthly_average(df: DataFrame, cols=RATE_COLUMNS, series=SERIES, date_col: str = "rate_date") -> DataFrame:
    """Monthly mean of each rate per series, truncated to 6 places; gaps are not filled.

    Year and month come from the date.  A plain aggregate: partial sums and
    counts are combined before the shuffle.
    """
    d = F.col(date_col)
    return df.groupBy(
        *series, F.year(d).alias("rate_year"), F.month(d).alias("month_num")
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        *[truncated_mean(c).alias(f"avg_{c}") for c in cols],
    )


def period_end_rows(monthly: DataFrame, as_of: date) -> DataFrame:
    """December of every year before ``as_of``'s year, plus ``as_of``'s month of its year."""
    y, m = F.col("rate_year"), F.col("month_num")
    return monthly.filter(
        ((m == 12) & (y < F.lit(as_of.year))) | ((y == F.lit(as_of.year)) & (m == F.lit(as_of.month)))
    )


def _decimal_change(cur, prev):
    """``(cur - prev) / prev`` in decimal; null for a null or zero ``prev``."""
    cur = cur.cast("decimal(20,6)")
    prev = prev.cast("decimal(20,6)")
    return F.try_divide(cur - prev, prev)


def change_report(monthly: DataFrame, as_of: date, series=SERIES, value: str = "avg_central_rate") -> DataFrame:
    """Year-end value per series and its change against the previous kept year-end."""
    kept = period_end_rows(monthly, as_of)
    w = Window.partitionBy(*series).orderBy("rate_year")
    change = _decimal_change(F.col(value), F.lag(value).over(w))
    out = kept.select(*series, "rate_year", "month_num", value, change.alias("_change"))
    return out.select(
        *series,
        "rate_year",
        "month_num",
        value,
        F.col("_change").cast("double").alias("change_rate"),
        percent_text("_change").alias("change_text"),
    )


def reciprocal_change_report(monthly: DataFrame, as_of: date, series=SERIES, value: str = "avg_central_rate") -> DataFrame:
    """Like :func:`change_report`, on ``1 / value``: the quote seen from the other currency.

    The relative change of reciprocals ``(1/c - 1/p) / (1/p)`` equals
    ``(p - c) / c`` and is computed in that exact decimal form.
    """
    kept = period_end_rows(monthly, as_of)
    w = Window.partitionBy(*series).orderBy("rate_year")
    cur = F.col(value).cast("decimal(20,6)")
    prev = F.lag(value).over(w).cast("decimal(20,6)")
    recip = F.try_divide(F.lit(1).cast("decimal(1,0)"), F.when(cur != 0, cur))
    change = F.when((cur != 0) & (prev != 0), F.try_divide(prev - cur, cur))
    out = kept.select(*series, "rate_year", "month_num", recip.alias("_recip"), change.alias("_change"))
    return out.select(
        *series,
        "rate_year",
        "month_num",
        F.col("_recip").cast("double").alias("reciprocal_rate"),
        F.col("_change").cast("double").alias("change_rate"),
        percent_text("_change").alias("change_text"),
    )


def sequence_rows(df: DataFrame, series=SERIES, date_col: str = "rate_date", name: str = "seq") -> DataFrame:
    """Number each series from newest to oldest, from 1 without gaps."""
    w = Window.partitionBy(*series).orderBy(F.col(date_col).desc())
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def latest_rows(df: DataFrame, n: int = 10, series=SERIES, date_col: str = "rate_date", tie: str = "quote_id") -> DataFrame:
    """The ``n`` newest rows of every series, numbered newest first (ties by ``tie``).

    Planned as a per-series top-n, so each map task forwards at most ``n`` rows
    per series to the shuffle.
    """
    w = Window.partitionBy(*series).orderBy(F.col(date_col).desc(), F.col(tie).asc())
    return df.withColumn("seq", F.row_number().over(w)).filter(F.col("seq") <= n)


def stale_series(df: DataFrame, as_of: date, series=SERIES, date_col: str = "rate_date") -> DataFrame:
    """Per series: last date and Monday-to-Friday days from it to ``as_of``."""
    g = df.groupBy(*series).agg(F.max(date_col).alias("last_date"))
    return g.withColumn("business_days_behind", business_days_between("last_date", F.lit(as_of)))


def series_gaps(df: DataFrame, series=SERIES, date_col: str = "rate_date") -> DataFrame:
    """Per series: its span, quoted days, business days missing inside the span and the longest gap.

    A gap between two consecutive quotes is the number of Monday-to-Friday
    days strictly between them.  One window over each series (bounded by the
    days of its span) and one aggregate.
    """
    w = Window.partitionBy(*series).orderBy(F.col(date_col))
    prev = F.lag(date_col).over(w)
    gaps = df.select(*series, date_col, prev.alias("_prev")).withColumn(
        "_gap",
        F.when(
            F.col("_prev").isNotNull(),
            F.greatest(business_days_between("_prev", date_col) - F.when(F.dayofweek(date_col).between(2, 6), 1).otherwise(0), F.lit(0)),
        ),
    )
    return gaps.groupBy(*series).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("quoted_days"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("missing_business_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
