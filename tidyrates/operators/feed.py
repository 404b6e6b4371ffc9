"""Incremental quote feed: validation, latest versions, late rows and merges.

The feed is delivered at least once, in arrival order, with repeats, late
rows and corrections.  These functions define the results on a batch of feed
rows; the streaming jobs in :mod:`tidyrates.streaming` produce the same
results incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_KEY, RATE_COLUMNS, SERIES, CleaningConfig
from tidyrates.functions.calendar import month_name
from tidyrates.functions.labels import standard_label
from tidyrates.functions.numeric import truncated_mean
from tidyrates.operators import outliers

FEED_COLUMNS = ("source_id", "currency", "rate_date", *RATE_COLUMNS, "received_at")

# Kept labels of the cleaned table: each holds at least the minimum share of
# quotes, so there are at most 1 / min_share of them and broadcasting is safe.
_REASON_ORDER = ("null_field", "unknown_source", "sunday", "unknown_currency")


def known_currencies(cleaned: DataFrame) -> DataFrame:
    """Distinct standard labels of the cleaned quotes."""
    return cleaned.select("currency").distinct()


def with_reject_reason(feed: DataFrame, sources: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a feed row, or null when it is accepted.

    Checks, in order: a required field is null, the source is unknown, the
    date is a Sunday, the standard label is not a cleaned currency.
    ``sources`` is joined without a size assumption; ``currencies`` is a
    bounded set and is broadcast.
    """
    src = sources.select("source_id").distinct().withColumn("_known_source", F.lit(True))
    cur = currencies.select(F.col("currency").alias("_std")).withColumn("_known_currency", F.lit(True))
    rows = feed.withColumn("_std", standard_label("currency"))
    rows = rows.join(src, "source_id", "left").join(F.broadcast(cur), "_std", "left")
    missing = F.col("currency").isNull() | F.col("rate_date").isNull()
    for c in RATE_COLUMNS:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, F.lit("null_field"))
        .when(F.col("_known_source").isNull(), F.lit("unknown_source"))
        .when(F.dayofweek("rate_date") == 1, F.lit("sunday"))
        .when(F.col("_known_currency").isNull(), F.lit("unknown_currency"))
    )
    return rows.withColumn("reason", reason).drop("_known_source", "_known_currency")


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected feed rows as read, with their reason."""
    return checked.filter(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted feed rows with the standard label in ``currency``."""
    return checked.filter(F.col("reason").isNull()).withColumn("currency", F.col("_std")).select(*FEED_COLUMNS)


def latest_versions(accepted_rows: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """One row per key: the latest version and the number of distinct versions.

    The latest is the greatest ``received_at``; ties go to the greatest
    central, then buying, then selling rate.  Exact repeats count once.
    Versions are deduplicated first, then aggregated with partial
    aggregation, so a much-repeated key is collapsed before the shuffle.
    """
    versions = accepted_rows.dropDuplicates([*key, *RATE_COLUMNS, "received_at"])
    g = versions.groupBy(*key).agg(
        F.max(F.struct("received_at", "central_rate", "buying_rate", "selling_rate")).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return g.select(*key, *[F.col(f"_v.{c}").alias(c) for c in RATE_COLUMNS], F.col("_v.received_at").alias("received_at"), "versions")


def watermark_state(accepted_rows: DataFrame) -> DataFrame:
    """One row summarising arrivals for the next batch: the last arrival time, the
    greatest date received before it and the greatest date received at it."""
    last = accepted_rows.agg(F.max("received_at").alias("last_received_at"))
    j = accepted_rows.crossJoin(F.broadcast(last))  # one row
    return j.agg(
        F.max("last_received_at").alias("last_received_at"),
        F.max(F.when(F.col("received_at") < F.col("last_received_at"), F.col("rate_date"))).alias("before_last"),
        F.max(F.when(F.col("received_at") == F.col("last_received_at"), F.col("rate_date"))).alias("at_last"),
    )


def merge_watermark_state(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Combine the state of earlier arrivals with that of a later batch."""
    p = prior.select(*[F.col(c).alias(f"p_{c}") for c in ("last_received_at", "before_last", "at_last")])
    j = current.crossJoin(p)
    same = F.col("last_received_at") == F.col("p_last_received_at")
    newer = F.col("last_received_at") > F.col("p_last_received_at")
    prior_all = F.greatest("p_before_last", "p_at_last")
    return j.select(
        F.greatest("last_received_at", "p_last_received_at").alias("last_received_at"),
        F.when(F.col("p_last_received_at").isNull(), F.col("before_last"))  # no accepted row before
        .when(F.col("last_received_at").isNull(), F.col("p_before_last"))
        .when(same, F.greatest("before_last", "p_before_last"))
        .when(newer, F.greatest("before_last", prior_all))
        .otherwise(F.col("p_before_last"))
        .alias("before_last"),
        F.when(F.col("p_last_received_at").isNull(), F.col("at_last"))
        .when(F.col("last_received_at").isNull(), F.col("p_at_last"))
        .when(same, F.greatest("at_last", "p_at_last"))
        .when(newer, F.col("at_last"))
        .otherwise(F.col("p_at_last"))
        .alias("at_last"),
    )


def late_rows(accepted_rows: DataFrame, delay_days: int = 10, prior: DataFrame | None = None) -> DataFrame:
    """Feed rows dated more than ``delay_days`` before the event-time watermark they meet.

    A row's watermark is the greatest ``rate_date`` among rows received
    strictly earlier; rows sharing one arrival time don't see each other.
    The running maximum is a distributed prefix scan: the distinct arrival
    times (with their greatest date) are range-partitioned, which balances
    even a burst of arrivals, and checkpointed so the ranges stay fixed; each
    range's maximum (one row per range) gives the prefix before it, and a
    running maximum inside the range gives the rest.  ``prior`` (see
    :func:`watermark_state`) carries the arrivals of earlier stream batches.
    """
    per_ts = accepted_rows.groupBy("received_at").agg(F.max("rate_date").alias("_m"))
    ranged = (
        per_ts.repartitionByRange("received_at")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_range = ranged.groupBy("_pid").agg(F.max("_m").alias("_rm"), F.min("received_at").alias("_lo"))
    before = Window.orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    prefix = per_range.select("_pid", F.max("_rm").over(before).alias("_before_range"))
    within = Window.partitionBy("_pid").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        ranged.withColumn("_before_ts", F.max("_m").over(within))
        .join(F.broadcast(prefix), "_pid")
        .withColumn("watermark_date", F.greatest("_before_range", "_before_ts"))
    )
    if prior is not None:
        p = F.broadcast(prior)  # one row
        earlier = (
            F.when(F.col("received_at") > F.col("last_received_at"), F.greatest("before_last", "at_last"))
            .when(F.col("received_at") == F.col("last_received_at"), F.col("before_last"))
        )
        marks = marks.crossJoin(p).withColumn("watermark_date", F.greatest("watermark_date", earlier))
    marks = marks.select("received_at", "watermark_date")
    rows = accepted_rows.join(marks, "received_at", "inner")
    late = rows.filter(F.col("rate_date") < F.date_sub("watermark_date", delay_days))
    return late.select(
        "source_id", "currency", "rate_date", "received_at", "watermark_date",
        F.datediff("watermark_date", "rate_date").alias("days_late"),
    )


def _feed_years(latest: DataFrame) -> DataFrame:
    """Calendar years the feed touches: at most one row per year, broadcast."""
    return F.broadcast(latest.select(F.year("rate_date").alias("_year")).distinct())


def split_by_feed_years(target: DataFrame, latest: DataFrame):
    """(rows of years the feed touches, rows of other years).

    Only the touched years take part in key joins with the feed; the rest
    pass through unchanged (a partition filter on a table partitioned by year).
    """
    years = _feed_years(latest)
    cond = F.year(target["rate_date"]) == years["_year"]
    touched = target.join(years, cond, "left_semi")
    untouched = target.join(years, cond, "left_anti")
    return touched, untouched


def new_keys(cleaned: DataFrame, latest: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """Latest feed versions whose key the cleaned table does not hold."""
    touched, _ = split_by_feed_years(cleaned.select(*key), latest)
    return latest.join(touched, list(key), "left_anti").select(*key, *RATE_COLUMNS, "received_at")


def restatements(cleaned: DataFrame, latest: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """Cleaned quotes that the feed restates with different rates, old beside new."""
    key = list(key)
    touched, _ = split_by_feed_years(cleaned.select(*key, "quote_id", *RATE_COLUMNS), latest)
    old = touched.select(*key, "quote_id", *[F.col(c).alias(f"old_{c}") for c in RATE_COLUMNS])
    new = latest.select(*key, *[F.col(c).alias(f"new_{c}") for c in RATE_COLUMNS])
    j = old.join(new, key, "inner")
    differs = F.lit(False)
    for c in RATE_COLUMNS:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.try_divide(F.col("new_central_rate").cast("double"), F.col("old_central_rate").cast("double")) - 1
    return j.filter(differs).select(
        *key, "quote_id",
        *[f"old_{c}" for c in RATE_COLUMNS], *[f"new_{c}" for c in RATE_COLUMNS],
        change.alias("central_change"),
    )


def monthly_from_latest(latest: DataFrame) -> DataFrame:
    """Monthly mean rates per series over the latest version of each key, truncated to 6 places."""
    d = F.col("rate_date")
    return latest.groupBy("source_id", "currency", F.year(d).alias("rate_year"), F.month(d).alias("month_num")).agg(
        F.count(F.lit(1)).alias("observations"), *[truncated_mean(c).alias(f"avg_{c}") for c in RATE_COLUMNS]
    )


def merge_step(current: DataFrame, latest: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """Upsert feed versions, one per key, into merged rows; all of them carry ``received_at``.

    ``current`` has ``origin`` history (null ``received_at``), feed_update or
    feed_new.  A key from history takes the feed's rates and becomes
    feed_update; a key already taken from the feed changes only for a later
    version; an unseen key is added as feed_new, with a null quote_id and
    calendar fields from its date.
    """
    key = list(key)
    order = ["received_at", "central_rate", "buying_rate", "selling_rate"]
    new = latest.select(*key, F.struct(*order).alias("_new"))
    m = current.withColumn("_old", F.struct(*order)).join(new, key, "full_outer")
    unseen = F.col("_old").isNull()
    takes = F.col("_new").isNotNull() & (F.col("received_at").isNull() | (F.col("_new") > F.col("_old")))
    return m.select(
        *key,
        "quote_id",
        F.when(unseen, F.year("rate_date")).otherwise(F.col("rate_year")).cast("int").alias("rate_year"),
        F.when(unseen, month_name("rate_date")).otherwise(F.col("rate_month")).alias("rate_month"),
        *[F.when(takes, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in RATE_COLUMNS],
        F.when(unseen, F.lit("feed_new"))
        .when(takes & (F.col("origin") == "history"), F.lit("feed_update"))
        .otherwise(F.col("origin"))
        .alias("origin"),
        F.when(takes, F.col("_new.received_at")).otherwise(F.col("received_at")).alias("received_at"),
    )


def repair_feed_rows(merged: DataFrame, others: DataFrame, first_year: int, config: CleaningConfig) -> DataFrame:
    """Repair outliers among the feed rows of merged quotes, by the rules of the cleaning job.

    ``merged`` holds whole years from ``first_year`` on, and ``others`` the quotes
    of all other years.  Of those, only the ones next to the merged years count, as
    neighbours: an aggregate of two rows per series, not a shuffle of the history.
    Returns the merged rows with ``repaired``, true where the rates were replaced.
    """
    early = F.year("rate_date") < first_year
    before, after = F.when(early, F.col("rate_date")), F.when(~early, F.col("rate_date"))
    # One value at a time: for whole rows as values, Spark would sort all of ``others``.
    ends = others.groupBy(*SERIES).agg(
        F.struct(F.max(before).alias("rate_date"), *[F.max_by(c, before).alias(c) for c in RATE_COLUMNS]).alias("before"),
        F.struct(F.min(after).alias("rate_date"), *[F.min_by(c, after).alias(c) for c in RATE_COLUMNS]).alias("after"),
    )
    ends = ends.select(*SERIES, F.inline(F.array("before", "after"))).where("rate_date is not null").withColumn("_merged", F.lit(False))
    rows = merged.withColumn("_merged", F.lit(True)).unionByName(ends, allowMissingColumns=True)
    marked = outliers.mark_outliers(outliers.by_series(rows), config.outlier_columns, config.fence_k)
    marked = marked.withColumn("repaired", F.col("is_outlier") & (F.col("origin") != "history"))
    fallback = {c: config.fallback_for(c) for c in RATE_COLUMNS}
    return outliers.repair_marked(marked, RATE_COLUMNS, fallback, flag="repaired").where("_merged").select(*merged.columns, "repaired")


def refreshed_months(rows: DataFrame) -> DataFrame:
    """Monthly mean rates per series, with the feed rows and repaired rows among them."""
    d = F.col("rate_date")
    return rows.groupBy(*SERIES, F.year(d).alias("rate_year"), F.month(d).alias("month_num")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("origin") != "history").alias("feed_rows"),
        F.count_if(F.col("repaired")).alias("repaired_rows"),
        *[truncated_mean(c).alias(f"avg_{c}") for c in RATE_COLUMNS],
    )


def screen_against_fences(latest: DataFrame, fences: DataFrame, cols=RATE_COLUMNS) -> DataFrame:
    """Flag latest feed versions that break their series' fences while their rates disagree.

    ``fences`` is the output of :func:`tidyrates.operators.outliers.quartile_fences`
    over the history (one row per series and year).  A quote meets the fences of
    its year or, where the history has none yet, of the latest year before it.
    Quotes without any such year are kept unscreened (``screened`` false).
    """
    from tidyrates.functions.numeric import row_spread

    bounds = [f"{c}_{b}" for c in cols for b in ("lo", "hi")]
    years = fences.groupBy(*SERIES).agg(F.collect_list(F.struct("rate_year", *bounds)).alias("_years"))  # a row per calendar year
    j = latest.join(years, list(SERIES), "left")
    known = F.array_max(F.filter("_years", lambda y: y["rate_year"] <= F.year("rate_date")))
    j = j.withColumn("_known", known).select(*latest.columns, *[F.col(f"_known.{b}").alias(b) for b in bounds])
    outside = {c: (F.col(c) < F.col(f"{c}_lo")) | (F.col(c) > F.col(f"{c}_hi")) for c in cols}
    flagged = F.array_compact(F.array(*[F.when(outside[c], F.lit(c)) for c in cols]))
    out = j.withColumns(
        {
            "screened": F.col(f"{cols[0]}_lo").isNotNull(),
            "spread": row_spread(RATE_COLUMNS),
            "flagged_columns": flagged,
        }
    )
    out = out.withColumn("suspect", F.col("screened") & (F.col("spread") > 0) & (F.size("flagged_columns") > 0))
    return out.select(*QUOTE_KEY, *RATE_COLUMNS, "received_at", "screened", "spread", "flagged_columns", "suspect")


def silences(known: DataFrame, rows: DataFrame, hours: int) -> tuple[DataFrame, DataFrame]:
    """Gaps of over ``hours`` in the arrivals of a series, and the last arrivals after ``rows``.

    ``known`` has each series' ``last_received_at`` so far and whether a silence since then has
    been ``raised``.  A gap lasts until ``resumed_at``, or is still open (null) when any
    series' arrival proves it.  Rows that arrived before the last known one are repeats.
    """
    series = ["source_id", "currency"]
    new = rows.groupBy(*series, "received_at").agg(F.lit(False).alias("raised")).withColumnRenamed("received_at", "last_received_at")
    before = known.select(*series, F.col("last_received_at").alias("known_at"))
    new = new.join(before, series, "left").where("known_at is null or last_received_at > known_at").drop("known_at")
    arrivals = known.unionByName(new)
    following = arrivals.withColumn("resumed_at", F.lead("last_received_at").over(Window.partitionBy(*series).orderBy("last_received_at")))
    newest = arrivals.agg(F.max("last_received_at").alias("newest"))  # one row
    alarm = F.col("last_received_at") + F.make_dt_interval(hours=F.lit(hours))
    marked = following.crossJoin(newest).withColumns({"alarm_at": alarm, "silent": F.coalesce("resumed_at", "newest") > alarm})
    last = marked.where("resumed_at is null").select(*series, "last_received_at", (F.col("raised") | F.col("silent")).alias("raised"))
    return marked.where("silent").drop("silent", "newest"), last
