"""Profiles of the quote table: counts, shares, labels, keys and calendar checks.

Shares divide a group count by the grand total.  Totals are one-row aggregates
cross-joined (broadcast) to the grouped counts, so no window ever spans the
whole table in one task.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_KEY, RATE_COLUMNS, SERIES
from tidyrates.functions.calendar import (
    month_name,
    sunday_week_of_year,
    weekday_name,
    weekday_num,
    year_month,
)
from tidyrates.functions.numeric import percent_text
from tidyrates.operators.cleaning import duplicates_with_kept, inconsistent_calendar, rare_label_flags


def future_rows(df: DataFrame, as_of: date, date_col: str = "rate_date") -> DataFrame:
    """Rows dated strictly after ``as_of``."""
    return df.filter(F.col(date_col) > F.lit(as_of))


def date_range(df: DataFrame, date_col: str = "rate_date") -> DataFrame:
    """One row: earliest and latest date and the row count."""
    return df.agg(
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def with_share(counts: DataFrame, n: str = "observations") -> DataFrame:
    """Add ``share`` = count / sum of counts, as a double, plus its percent text."""
    total = counts.agg(F.sum(n).alias("_total"))
    exact = F.col(n).cast("decimal(20,0)") / F.col("_total").cast("decimal(20,0)")
    share = F.col(n).cast("double") / F.col("_total").cast("double")
    return (
        counts.crossJoin(F.broadcast(total))  # one row
        .withColumns({"share": share, "share_text": percent_text(exact)})
        .drop("_total")
    )


def weekday_profile(df: DataFrame, date_col: str = "rate_date") -> DataFrame:
    """Count and share per weekday present (Sunday = 1)."""
    d = F.col(date_col)
    counts = df.groupBy(
        weekday_name(d).alias("weekday_name"), weekday_num(d).alias("weekday_num")
    ).agg(F.count(F.lit(1)).alias("observations"))
    return with_share(counts)


def label_profile(df: DataFrame, col: str = "currency") -> DataFrame:
    """Each raw label with its length (trailing spaces not counted) and count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("observations")).select(
        col, F.length(F.rtrim(F.col(col))).alias("char_length"), "observations"
    )


def category_share(df: DataFrame, col: str = "currency") -> DataFrame:
    """Count and share per label."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("observations"))
    return with_share(counts)


def label_repair_map(
    df: DataFrame, min_share: Decimal = Decimal("0.01"), raw_col: str = "raw_currency", col: str = "currency"
) -> DataFrame:
    """Raw label to standard label pairs with counts and whether the label is kept."""
    pairs = df.groupBy(raw_col, col).agg(F.count(F.lit(1)).alias("observations"))
    flags = rare_label_flags(df, min_share, col)
    return pairs.join(flags, on=col, how="left").select(raw_col, col, "observations", "kept")


def key_uniqueness(df: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """Two rows: the total row count and the number of distinct keys."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(F.sum("_n").alias("Total"), F.count(F.lit(1)).alias("Distinct"))
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("Total").alias("category"), F.col("Total").cast("bigint").alias("count")),
                F.struct(F.lit("Distinct").alias("category"), F.col("Distinct").alias("count")),
            )
        )
    )


def duplicate_rows(df: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """Rows removed by deduplication, with the kept row's id and whether rates agree."""
    dups = duplicates_with_kept(df, key)
    same = F.lit(True)
    for c in RATE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    return dups.select("quote_id", "source_id", "rate_date", "currency", "kept_quote_id", same.alias("same_rates"))


def calendar_features(df: DataFrame, date_col: str = "rate_date") -> DataFrame:
    """One row per distinct date with its calendar fields."""
    d = F.col(date_col)
    return df.select(d).distinct().select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_num"),
        month_name(d).alias("month_name"),
        weekday_num(d).alias("weekday_num"),
        weekday_name(d).alias("weekday_name"),
        sunday_week_of_year(d).alias("week_of_year"),
        year_month(d).alias("year_month"),
    )


def calendar_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose stored year or month name disagrees with the date, side by side."""
    d = F.col("rate_date")
    return df.filter(inconsistent_calendar()).select(
        "quote_id",
        "rate_date",
        "currency",
        F.col("rate_year").cast("int").alias("rate_year"),
        F.year(d).alias("derived_year"),
        "rate_month",
        month_name(d).alias("derived_month"),
    )


def consistency_summary(df: DataFrame) -> DataFrame:
    """Two rows: counts of inconsistent and consistent rows (a zero count included)."""
    bad = inconsistent_calendar()
    totals = df.agg(
        F.count_if(bad).alias("Inconsistent"), F.count_if(~bad).alias("Consistent")
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("Inconsistent").alias("category"), F.col("Inconsistent").alias("count")),
                F.struct(F.lit("Consistent").alias("category"), F.col("Consistent").alias("count")),
            )
        )
    )


def share_deviation(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Per group: count, share, unweighted mean share (1 / groups) and the absolute gap."""
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("observations"))
    totals = counts.agg(F.sum("observations").alias("_total"), F.count(F.lit(1)).alias("_groups"))
    share = F.col("observations") / F.col("_total")
    mean_share = F.lit(1.0) / F.col("_groups")
    return (
        counts.crossJoin(F.broadcast(totals))  # one row
        .select(
            name,
            "observations",
            share.alias("share"),
            mean_share.alias("mean_share"),
            F.abs(share - mean_share).alias("abs_deviation"),
        )
    )


def period_counts(df: DataFrame, year: int, year_col: str = "rate_year", date_col: str = "rate_date") -> DataFrame:
    """Counts per ``yyyy-MM`` of the date, over rows whose stored year is ``year``."""
    return (
        df.filter(F.col(year_col) == F.lit(year))
        .groupBy(year_month(date_col).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def calendar_coverage(df: DataFrame, by=(*SERIES, "rate_year"), date_col: str = "rate_date") -> DataFrame:
    """Per group: rows, distinct months and distinct Sunday-start weeks of the date.

    A year has 54 such weeks at most, so a group's months and weeks are the bits of two numbers.
    """
    d = F.col(date_col)
    distinct = lambda number: F.coalesce(F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int")))).cast("long"), F.lit(0).cast("long"))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("data_points"),
        distinct(F.month(d)).alias("months_observed"),
        distinct(sunday_week_of_year(d)).alias("weeks_observed"),
    )
