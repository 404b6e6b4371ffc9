"""Outlier detection and repair for panels of rate series.

A quote is an outlier when one of its rates lies strictly outside the
interquartile fences of its series and year *and* its three rates disagree
(a positive spread).  Genuine moves shift all three rates together and keep a
zero spread, so they are not flagged.  A flagged quote takes, for every rate,
the mean of the neighbouring quotes of its series.

Layout: callers pass rows already hash-partitioned by series (see
:func:`by_series`).  The rows of each (series, year) are gathered once, beside the
sorted values that its quartiles come from, and the neighbours are a window over the
series; both steps reuse that one partitioning, and the rows are prepared and shuffled
once.  A (series, year) group holds at most one quote per day, so what is
gathered is bounded by the days in a year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import RATE_COLUMNS, SERIES, CleaningConfig
from tidyrates.functions.numeric import interpolated_quantile, row_spread


def by_series(df: DataFrame, series=SERIES) -> DataFrame:
    """Hash-partition rows by series so that per-series steps need no further shuffle."""
    return df.repartition(*series)


def quartile_fences(
    df: DataFrame,
    cols=RATE_COLUMNS,
    by=(*SERIES, "rate_year"),
    k: Decimal = Decimal("1.5"),
    **also: Column,
) -> DataFrame:
    """Per group: exact Q1, Q3, IQR and fences ``Q1 - k*IQR`` and ``Q3 + k*IQR`` per column.

    Quartiles are continuous: the value at 1-based position ``1 + p(n-1)`` of the
    ascending values, interpolated linearly, computed in decimal.  Output
    columns are ``<col>_q1``, ``<col>_q3``, ``<col>_iqr``, ``<col>_lo``, ``<col>_hi``,
    and before them any other aggregates given by name.
    """
    k = Decimal(str(k))
    arrays = df.groupBy(*by).agg(
        *[F.sort_array(F.collect_list(c)).alias(f"_v_{c}") for c in cols], *[value.alias(name) for name, value in also.items()]
    )
    out = []
    for c in cols:
        q1 = interpolated_quantile(f"_v_{c}", "0.25").cast("decimal(24,6)")
        q3 = interpolated_quantile(f"_v_{c}", "0.75").cast("decimal(24,6)")
        out += [q1.alias(f"{c}_q1"), q3.alias(f"{c}_q3")]
    fences = arrays.select(*by, *also, *out)
    cols_out = {}
    for c in cols:
        iqr = F.col(f"{c}_q3") - F.col(f"{c}_q1")
        cols_out[f"{c}_iqr"] = iqr
        cols_out[f"{c}_lo"] = F.col(f"{c}_q1") - F.lit(k) * iqr
        cols_out[f"{c}_hi"] = F.col(f"{c}_q3") + F.lit(k) * iqr
    return fences.withColumns(cols_out)


def attach_fences(
    df: DataFrame,
    cols=RATE_COLUMNS,
    k: Decimal = Decimal("1.5"),
    series=SERIES,
    year: str = "rate_year",
) -> DataFrame:
    """Add ``<col>_lo`` and ``<col>_hi`` of each row's (series, year) group.

    The group's rows are gathered beside its fences and laid out again, so ``df`` is
    computed once; joining fences to rows would prepare and shuffle all rows twice.
    """
    by = [*series, year]
    bounds = [f"{c}_{b}" for c in cols for b in ("lo", "hi")]
    rows = F.collect_list(F.struct(*[c for c in df.columns if c not in by]))
    fences = quartile_fences(df, cols, by, k, _rows=rows)
    return fences.select(*by, *bounds, F.inline("_rows")).select(*df.columns, *bounds)


def outside_fence(c: str) -> Column:
    """The value of ``c`` lies strictly outside its fences (equal is inside)."""
    return (F.col(c) < F.col(f"{c}_lo")) | (F.col(c) > F.col(f"{c}_hi"))


def mark_outliers(
    df: DataFrame,
    cols=RATE_COLUMNS,
    k: Decimal = Decimal("1.5"),
    series=SERIES,
    spread_cols=RATE_COLUMNS,
) -> DataFrame:
    """Add ``spread``, ``flagged_columns`` and the boolean ``is_outlier`` to every row."""
    fenced = attach_fences(df, cols, k, series)
    flagged = F.array_compact(F.array(*[F.when(outside_fence(c), F.lit(c)) for c in cols]))
    spread = row_spread(spread_cols)
    outside = F.lit(False)
    for c in cols:
        outside = outside | F.coalesce(outside_fence(c), F.lit(False))
    # Few rows lie outside, and only for those is the spread worked out where it is no output.
    out = fenced.withColumns({"spread": spread, "flagged_columns": flagged, "is_outlier": outside & (spread > 0)})
    return out.drop(*[f"{c}_{b}" for c in cols for b in ("lo", "hi")])


def neighbour_means(
    df: DataFrame,
    cols=RATE_COLUMNS,
    fallback: dict | None = None,
    series=SERIES,
    order: str = "rate_date",
) -> DataFrame:
    """Add ``mean_<col>``: the exact mean of the previous and next row of the series.

    A missing neighbour at either end of a series is replaced by the row's own
    value of ``fallback[col]`` (default: the column itself).  Rates of loaded
    quotes are never null, so a null from ``lag``/``lead`` only means "no row".
    """
    fallback = fallback or {}
    w = Window.partitionBy(*series).orderBy(F.col(order).asc())
    new = {}
    for c in cols:
        own = F.col(fallback.get(c, c))
        prev = F.coalesce(F.lag(c).over(w), own)
        nxt = F.coalesce(F.lead(c).over(w), own)
        new[f"mean_{c}"] = ((prev + nxt) / F.lit(2)).cast("decimal(19,5)")
    return df.withColumns(new)


def repair_marked(
    df: DataFrame,
    cols=RATE_COLUMNS,
    fallback: dict | None = None,
    series=SERIES,
    order: str = "rate_date",
    flag: str = "is_outlier",
) -> DataFrame:
    """Replace every rate of flagged rows by its neighbour mean, rounded to 4 places.

    Keeps the values before repair as ``old_<col>``.  Neighbours are read from
    the values before any repair, flagged or not.
    """
    means = neighbour_means(df, cols, fallback, series, order)
    new = {f"old_{c}": F.col(c) for c in cols}
    means = means.withColumns(new)
    repaired = {
        c: F.when(F.col(flag), F.round(F.col(f"mean_{c}"), 4)).otherwise(F.col(c)).cast("decimal(18,4)")
        for c in cols
    }
    return means.withColumns(repaired).drop(*[f"mean_{c}" for c in cols])


def detect_and_repair(df: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """One round of detection and repair on series-partitioned rows.

    Returns every row with its repaired rates, ``old_<rate>`` columns,
    ``spread``, ``flagged_columns`` and ``is_outlier``.
    """
    marked = mark_outliers(df, config.outlier_columns, config.fence_k)
    fallback = {c: config.fallback_for(c) for c in RATE_COLUMNS}
    return repair_marked(marked, RATE_COLUMNS, fallback)


def repair_unsettled(df: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """One of several rounds, on the series-years that the last one changed.

    Rows with ``settled`` lie beside them in their series: they count as neighbours
    and keep their values.  Adds ``unsettled``, true in every series-year with a
    repaired row, and ``beside``, true next to such a series-year; increases ``repairs``.
    """
    done = detect_and_repair(df, config)
    repaired = F.col("is_outlier") & ~F.col("settled")
    values = {c: F.when(F.col("settled"), F.col(f"old_{c}")).otherwise(F.col(c)) for c in RATE_COLUMNS}
    changed = F.max(repaired).over(Window.partitionBy(*SERIES, "rate_year"))
    done = done.withColumns(values | {"repairs": F.col("repairs") + repaired.cast("int"), "unsettled": changed})
    days = Window.partitionBy(*SERIES).orderBy("rate_date")
    beside = F.lag("unsettled", 1, False).over(days) | F.lead("unsettled", 1, False).over(days)
    return done.withColumn("beside", beside).select(*df.columns, "unsettled", "beside")
