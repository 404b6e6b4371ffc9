"""Comparisons between sources and between currencies of one source."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_KEY
from tidyrates.functions.numeric import interpolated_quantile, truncated_mean


def divergent_quotes(quotes: DataFrame, min_sources: int = 3, threshold: Decimal = Decimal("0.01")) -> DataFrame:
    """Quotes whose central rate departs from the median of all sources quoting the same thing.

    ``quotes`` holds one row per source, currency and day with its
    ``local_unit``.  Groups of (local unit, currency, day) with fewer than
    ``min_sources`` quotes or a median not above zero are left out.  One
    shuffle; a group holds one quote per source, whatever the length of the history.
    """
    groups = quotes.groupBy("local_unit", "currency", "rate_date").agg(
        F.array_sort(F.collect_list(F.struct("central_rate", "panel_quote_id", "source_id"))).alias("_quotes")
    )
    median = interpolated_quantile(F.col("_quotes.central_rate"), "0.5").cast("decimal(19,5)")
    groups = groups.withColumns({"sources": F.size("_quotes").cast("bigint"), "median_rate": median})
    groups = groups.filter((F.col("sources") >= min_sources) & (F.col("median_rate") > 0))
    limit = F.col("median_rate") * F.lit(threshold)
    departing = F.filter("_quotes", lambda q: F.abs(q["central_rate"] - F.col("median_rate")) > limit)
    return groups.withColumn("_quotes", departing).select("*", F.inline("_quotes")).select(
        "panel_quote_id", "source_id", "local_unit", "currency", "rate_date", "central_rate", "median_rate", "sources",
        (F.col("central_rate").cast("double") / F.col("median_rate").cast("double") - 1).alias("deviation"),
    )


def in_base_currency(quotes: DataFrame, base: str = "US DOLLAR") -> DataFrame:
    """Every quote's value in ``base``, through the source's own latest ``base`` quote up to that day.

    ``usd_rate`` is null where the source has no such quote yet or its rate is
    zero.  One window per source; a source publishes a bounded number of quotes a day.
    """
    quote = F.when(F.col("currency") == base, F.struct("rate_date", "central_rate"))
    so_far = Window.partitionBy("source_id").orderBy("rate_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = quotes.withColumn("_base", F.last(quote, ignorenulls=True).over(so_far))
    ratio = F.try_divide(F.col("central_rate").cast("double"), F.col("_base.central_rate").cast("double"))
    return rows.select(
        "quote_id", "source_id", "currency", "rate_date", F.col("_base.rate_date").alias("base_date"), ratio.alias("usd_rate")
    )


def unit_shocks(monthly: DataFrame, min_currencies: int = 3, min_change: float = 0.1) -> DataFrame:
    """Months in which a source's currencies moved together: its local unit gained or lost value.

    A series changes against its latest earlier month, however far back.  A
    month counts when at least ``min_currencies`` series have a change and the
    median change is at least ``min_change`` either way.
    """
    series = Window.partitionBy("source_id", "currency").orderBy("rate_year", "month_num")
    rate = F.col("avg_central_rate").cast("double")
    changes = monthly.withColumn("_change", F.try_divide(rate, F.lag(rate).over(series)) - 1)
    months = changes.groupBy("source_id", "rate_year", "month_num").agg(
        F.count("_change").alias("currencies"), F.median("_change").alias("median_change")
    )
    return months.filter((F.col("currencies") >= min_currencies) & (F.abs("median_change") >= min_change))


def label_suggestions(rare: DataFrame, monthly: DataFrame) -> DataFrame:
    """For each label of ``rare``, the kept currency whose monthly mean its rates come nearest to.

    Each row is matched with the currencies its source published in that
    month; the most frequent match is suggested, with its share of the matched
    rows.  Ties go to the currency first in code-point order.  The kept
    currencies of a month are few, so they travel as one array per source and month.
    """
    month = ["source_id", "rate_year", "month_num"]
    mean = F.col("avg_central_rate").cast("decimal(20,6)")
    known = monthly.filter(mean > 0).groupBy(*month).agg(F.collect_list(F.struct(mean.alias("mean"), "currency")).alias("_known"))
    rate = F.col("central_rate").cast("decimal(20,6)")
    nearest = F.array_min(
        F.transform("_known", lambda k: F.struct((F.abs(rate - k["mean"]) / k["mean"]).alias("distance"), k["currency"].alias("currency")))
    )
    rows = rare.select("currency", "central_rate", "source_id", F.year("rate_date").alias("rate_year"), F.month("rate_date").alias("month_num"))
    matches = rows.join(known, month, "left").select("currency", nearest["currency"].alias("_match"))
    counts = matches.groupBy("currency", "_match").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("_match").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("_match").alias("match"))))
    labels = counts.groupBy("currency").agg(
        F.sum("_n").alias("observations"),
        F.coalesce(F.sum(F.when(F.col("_match").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        best.alias("_best"),
    )
    return labels.select(
        "currency", "observations", "matched_rows", F.col("_best.match").alias("suggested_currency"),
        (-F.col("_best.n") / F.col("matched_rows")).alias("support"),
    )


def version_history(rows: DataFrame, key=QUOTE_KEY) -> DataFrame:
    """Every version of each quote, with the time from which and until which it was the known one.

    ``rows`` carry the three rates and ``known_since``.  Rows of a key that
    share a time count once, by the greatest central, then buying, then
    selling rate; a row that repeats the rates before it adds no version.
    Repeats are collapsed before the shuffle.
    """
    rates = F.struct("central_rate", "buying_rate", "selling_rate")
    known = rows.groupBy(*key, "known_since").agg(F.max(rates).alias("_rates"))
    in_time = Window.partitionBy(*key).orderBy("known_since")
    changed = known.withColumn("_before", F.lag("_rates").over(in_time)).filter(~F.col("_rates").eqNullSafe(F.col("_before")))
    return changed.select(
        *key, F.row_number().over(in_time).alias("version"),
        *[F.col(f"_rates.{c}").alias(c) for c in ("buying_rate", "central_rate", "selling_rate")],
        F.col("known_since").alias("valid_from"), F.lead("known_since").over(in_time).alias("valid_to"),
    )


def mean_revisions(versions: DataFrame) -> DataFrame:
    """Per series and month: the mean central rate as known when the month ended, and as known now.

    ``versions`` are those of :func:`version_history`.  A month ends at midnight UTC.  Both means
    come from one aggregate, so versions are shuffled once, as partial sums.
    """
    next_month = F.add_months(F.trunc("rate_date", "MM"), 1)
    ends = F.timestamp_seconds(F.datediff(next_month, F.lit("1970-01-01")).cast("bigint") * 86400)
    known = {
        "first": (F.col("valid_from") < ends) & (F.col("valid_to").isNull() | (F.col("valid_to") >= ends)),
        "latest": F.col("valid_to").isNull(),
    }
    means = [
        column for name, held in known.items()
        for column in (F.count_if(held).alias(f"{name}_days"), truncated_mean(F.when(held, F.col("central_rate"))).alias(f"{name}_avg_central_rate"))
    ]
    months = versions.groupBy("source_id", "currency", F.year("rate_date").alias("rate_year"), F.month("rate_date").alias("month_num")).agg(*means)
    ratio = F.try_divide(F.col("latest_avg_central_rate").cast("double"), F.col("first_avg_central_rate").cast("double"))
    return months.withColumn("revision", ratio - 1)
