"""Cleaning steps, each a ``DataFrame -> DataFrame`` function.

The steps follow the order of the cleaning job: dates, labels, rare labels,
duplicates, calendar fields and sparse years.  None of them collects rows to
the driver; the only global values (label and year shares) are small
aggregates joined back to the rows.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_KEY
from tidyrates.functions.calendar import month_name
from tidyrates.functions.labels import standard_label


def drop_invalid_dates(
    df: DataFrame, as_of: date, weekdays=(1,), date_col: str = "rate_date"
) -> DataFrame:
    """Keep rows not on a dropped weekday (Sunday = 1) and dated on or before ``as_of``."""
    d = F.col(date_col)
    return df.filter(~F.dayofweek(d).isin(list(weekdays)) & (d <= F.lit(as_of)))


def standardize_labels(df: DataFrame, col: str = "currency", raw_col: str | None = None) -> DataFrame:
    """Replace ``col`` by its standard label; optionally keep the raw text in ``raw_col``."""
    if raw_col:
        df = df.withColumn(raw_col, F.col(col))
    return df.withColumn(col, standard_label(col))


def share_at_least(count: Column, total: Column, min_share: Decimal) -> Column:
    """``count / total >= min_share``, compared exactly in decimal."""
    return count.cast("decimal(20,0)") >= total.cast("decimal(20,0)") * F.lit(Decimal(min_share))


def kept_groups(df: DataFrame, key: Column, name: str, min_share: Decimal) -> DataFrame:
    """Values of ``key`` holding at least ``min_share`` of the rows of ``df``.

    Two small aggregates: counts per value (partial aggregation before the
    shuffle) and the grand total.  At most ``1 / min_share`` values can pass,
    which bounds the size of the result whatever the input size.
    """
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("_n"))
    return kept_from_counts(counts, name, "_n", min_share)


def kept_from_counts(counts: DataFrame, name: str, n: str, min_share: Decimal) -> DataFrame:
    """Groups of a per-group count table holding at least ``min_share`` of the total.

    The total is a one-row aggregate of the count table, cross-joined (broadcast).
    """
    total = counts.agg(F.sum(n).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))  # one row
        .filter(share_at_least(F.col(n), F.col("_total"), min_share))
        .select(name)
    )


def rare_label_flags(df: DataFrame, min_share: Decimal = Decimal("0.01"), col: str = "currency") -> DataFrame:
    """The labels of ``df`` with ``kept`` telling whether each survives the rare-label rule."""
    kept = kept_groups(df, F.col(col), col, min_share).withColumn("kept", F.lit(True))
    labels = df.select(col).distinct()
    return labels.join(F.broadcast(kept), on=col, how="left").select(
        col, F.coalesce("kept", F.lit(False)).alias("kept")
    )


def first_per_key(df: DataFrame, key=QUOTE_KEY, order_by: str = "quote_id") -> DataFrame:
    """Keep the row with the lowest ``order_by`` of each key, whatever its values.

    Planned as a per-key top-1: each map task keeps its best row per key before
    the shuffle, so a key repeated very many times does not overload one task.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_of_key(df: DataFrame, key=QUOTE_KEY, order_by: str = "quote_id") -> DataFrame:
    """One row per key with ``kept_quote_id``, the lowest ``order_by`` of the key.

    A hash aggregate with partial aggregation: a key repeated very many times
    is collapsed before the shuffle.
    """
    return df.groupBy(*key).agg(F.min(order_by).alias("kept_quote_id"))


def with_first_of_key(df: DataFrame, key=QUOTE_KEY, order_by: str = "quote_id", firsts: DataFrame | None = None) -> DataFrame:
    """Add ``kept_quote_id`` to every row: the lowest ``order_by`` of the row's key.

    Joining the per-key minimum back moves each row once; adaptive execution
    splits a skewed key's partition on the row side.
    """
    key = list(key)
    firsts = first_of_key(df, key, order_by) if firsts is None else firsts
    return df.join(firsts, on=key, how="inner")


def duplicates_with_kept(df: DataFrame, key=QUOTE_KEY, order_by: str = "quote_id") -> DataFrame:
    """Rows that are not the first of their key, with the first row's id and rates."""
    key = list(key)
    keyed = with_first_of_key(df, key, order_by)
    firsts = keyed.filter(F.col(order_by) == F.col("kept_quote_id")).select(
        *key, *[F.col(c).alias(f"kept_{c}") for c in ("buying_rate", "central_rate", "selling_rate")]
    )
    dups = keyed.filter(F.col(order_by) != F.col("kept_quote_id"))
    return dups.join(firsts, on=key, how="inner")


def inconsistent_calendar(date_col: str = "rate_date", year_col: str = "rate_year", month_col: str = "rate_month") -> Column:
    """True when the stored year or month name disagrees with the date (case-insensitive)."""
    d = F.col(date_col)
    return (F.col(year_col) != F.year(d)) | (F.upper(F.col(month_col)) != F.upper(month_name(d)))


def repair_calendar(df: DataFrame, date_col: str = "rate_date", year_col: str = "rate_year", month_col: str = "rate_month") -> DataFrame:
    """Overwrite year and month name from the date on inconsistent rows; the date wins.

    ``rate_year`` becomes an int.  Consistent rows keep their stored values,
    upper-case month names included.
    """
    d = F.col(date_col)
    bad = inconsistent_calendar(date_col, year_col, month_col)
    return df.withColumns(
        {
            year_col: F.when(bad, F.year(d)).otherwise(F.col(year_col)).cast("int"),
            month_col: F.when(bad, month_name(d)).otherwise(F.col(month_col)),
        }
    )
