"""Hand-written cases for the rules that an oracle written by the same hand could get wrong.

All rows here are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidyrates.config import CleaningConfig
from tidyrates.functions.calendar import business_days_between, sunday_week_of_year
from tidyrates.functions.labels import standard_label
from tidyrates.functions.numeric import percent_text, row_spread, truncated_quotient
from tidyrates.operators import cleaning, outliers, reviews, stats, timeseries
from tidyrates.plans.stages import QuoteStages

RATE = "decimal(18,4)"


def quotes(spark, rows):
    """Rows of (quote_id, source_id, rate_date, currency, buying, central, selling)."""
    df = spark.createDataFrame(
        rows, "quote_id long, source_id long, rate_date date, currency string, b string, c string, s string"
    )
    return df.select(
        "quote_id", "source_id", "rate_date", "currency",
        F.year("rate_date").alias("rate_year"),
        F.date_format("rate_date", "MMMM").alias("rate_month"),
        F.col("b").cast(RATE).alias("buying_rate"),
        F.col("c").cast(RATE).alias("central_rate"),
        F.col("s").cast(RATE).alias("selling_rate"),
    )


def test_truncated_mean(spark):
    df = spark.createDataFrame([(D("2161.30"), 19), (D("2"), 3), (D("-10"), 3)], "t decimal(28,4), n long")
    got = [r[0] for r in df.select(truncated_quotient("t", "n")).collect()]
    assert got == [D("113.752631"), D("0.666666"), D("-3.333333")]


def test_percent_text(spark):
    df = spark.createDataFrame([(D("0.00125"),), (D("-0.00001"),), (None,), (D("-0.0756"),)], "x decimal(20,6)")
    assert [r[0] for r in df.select(percent_text("x")).collect()] == ["0.13%", "0.00%", None, "-7.56%"]


def test_row_spread(spark):
    df = spark.createDataFrame(
        [("99.5", "100", "100.5"), ("99", "100", "101"), ("99.5", "1000", "100.5")], "a string, b string, c string"
    ).select(*[F.col(c).cast(RATE).alias(c) for c in "abc"])
    assert [r[0] for r in df.select(row_spread(["a", "b", "c"])).collect()] == [0, 2, 1199]


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(date(2022, 1, 1),), (date(2022, 1, 2),), (date(2000, 12, 31),)], "d date")
    assert [r[0] for r in df.select(sunday_week_of_year("d")).collect()] == [1, 2, 54]


def test_business_days(spark):
    df = spark.createDataFrame(
        [(date(2024, 7, 12), 0), (date(2024, 7, 11), 1), (date(2024, 7, 5), 5), (date(2024, 7, 6), 5)],
        "last date, expected int",
    )
    out = df.select(business_days_between("last", F.lit(date(2024, 7, 12))).alias("n"), "expected").collect()
    assert all(r.n == r.expected for r in out)


def test_standard_labels(spark):
    raw = [" US DOLLAR", "us dollar ", "EUROS", "Pound Sterling ", "BRITISH POUND", "SDR (XDR)", "sdr",
           "SWISS FRANK", "DANISH KRONA", "danish kroner", "KUWAITI DINAR\t", "US DOLLAR ", "  ", "NORWEGIAN  KRONE"]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = [r[0] for r in df.select(standard_label("c")).collect()]
    assert got == ["US DOLLAR", "US DOLLAR", "EURO", "POUND STERLING", "POUND STERLING", "SDR", "SDR",
                   "SWISS FRANC", "DANISH KRONE", "DANISH KRONE", "KUWAITI DINAR\t", "US DOLLAR ", "",
                   "NORWEGIAN  KRONE"]
    # A standard label maps to itself.
    again = spark.createDataFrame([(g,) for g in got], "c string").select(standard_label("c")).collect()
    assert [r[0] for r in again] == got


def test_date_filter(spark):
    rows = [(i, 1, d, "EURO", "1", "1", "1") for i, d in enumerate(
        [date(2022, 7, 9), date(2022, 7, 10), date(2022, 7, 15), date(2022, 7, 22)])]
    kept = cleaning.drop_invalid_dates(quotes(spark, rows), date(2022, 7, 15))
    assert sorted(r.rate_date for r in kept.collect()) == [date(2022, 7, 9), date(2022, 7, 15)]


def test_dedup_after_labels(spark):
    df = quotes(spark, [(2, 1, date(2024, 1, 2), "EURO", "1", "2", "3"), (1, 1, date(2024, 1, 2), "EUROS", "4", "5", "6")])
    out = cleaning.first_per_key(cleaning.standardize_labels(df)).collect()
    assert [(r.quote_id, r.currency) for r in out] == [(1, "EURO")]


def test_rare_label_share_boundary(spark):
    # 99 rows of A and 1 row of B: B holds exactly 1% and stays; with a third label C it falls below.
    rows = [(i, 1, date(2024, 1, 2), "A", "1", "1", "1") for i in range(99)] + [(99, 1, date(2024, 1, 2), "B", "1", "1", "1")]
    kept = QuoteStages(quotes(spark, rows).withColumn("captured_at", F.current_timestamp())).labelled
    assert kept.filter("currency = 'B'").count() == 1
    rows.append((100, 1, date(2024, 1, 2), "C", "1", "1", "1"))
    kept = QuoteStages(quotes(spark, rows).withColumn("captured_at", F.current_timestamp())).labelled
    assert kept.filter("currency = 'B'").count() == 0


def test_calendar_repair(spark):
    df = spark.createDataFrame(
        [(1, date(2024, 7, 12), 2024, "JULY"), (2, date(2024, 7, 12), 2024, "Jul"), (3, date(2024, 7, 12), 2023, "July")],
        "quote_id long, rate_date date, rate_year short, rate_month string",
    )
    out = {r.quote_id: (r.rate_year, r.rate_month) for r in cleaning.repair_calendar(df).collect()}
    assert out == {1: (2024, "JULY"), 2: (2024, "July"), 3: (2024, "July")}


def _series(spark, centrals, flagged):
    rows = [(i + 1, 1, date(2024, 1, 1 + i), "EURO", str(c - 1), str(c), str(c + 1)) for i, c in enumerate(centrals)]
    df = quotes(spark, rows).withColumn("is_outlier", F.col("quote_id").isin(flagged))
    fallback = {c: CleaningConfig().fallback_for(c) for c in ("buying_rate", "central_rate", "selling_rate")}
    out = outliers.repair_marked(df, fallback=fallback)
    return {r.quote_id: r for r in out.collect()}


def test_repair_uses_neighbours(spark):
    out = _series(spark, [100, 1000, 102], [2])
    assert out[2].central_rate == D("101.0000")
    assert out[1].central_rate == D("100.0000") and out[3].central_rate == D("102.0000")


def test_adjacent_outliers(spark):
    out = _series(spark, [100, 1000, 1000, 102], [2, 3])
    assert out[2].central_rate == D("550.0000") and out[3].central_rate == D("551.0000")


def test_outlier_at_series_start(spark):
    out = _series(spark, [1000, 102], [1])
    assert out[1].central_rate == D("551.0000")
    # Selling falls back to the row's own central rate: (1000 + 103) / 2.
    assert out[1].selling_rate == D("551.5000")
    assert out[1].buying_rate == D("550.0000")


def test_medians_of_one_to_ten(spark):
    rows = [(i, 1, date(2024, 1, i), "EURO", str(i), str(i), str(i)) for i in range(1, 11)]
    df = quotes(spark, rows)
    r = stats.rank_median(df).collect()[0]
    assert r.median == D("5.5") and r.legacy_median == D("4")
    m = stats.median_cont_vs_disc(df).collect()[0]
    assert m.median_cont == 5.5 and m.median_disc == D("5")
    two = stats.rank_median(quotes(spark, rows[:2])).collect()[0]
    assert two.legacy_median is None
    one = stats.describe_by(quotes(spark, rows[:1])).collect()[0]
    assert one.stddev is None


def test_fence_equal_value_is_inside(spark):
    # A pegged series: every quartile is 100, so fences are 100 and 100 is inside.
    rows = [(i, 1, date(2024, 1, i), "EURO", "99", "100", "101") for i in range(1, 9)]
    rows.append((9, 1, date(2024, 1, 9), "EURO", "99", "100", "150"))
    marked = outliers.mark_outliers(quotes(spark, rows))
    flagged = {r.quote_id: r.flagged_columns for r in marked.filter("is_outlier").collect()}
    assert flagged == {9: ["selling_rate"]}


def test_genuine_move_is_kept(spark):
    # All three rates move together: outside the fences but a zero spread.
    rows = [(i, 1, date(2024, 1, i), "EURO", "99.5", "100", "100.5") for i in range(1, 9)]
    rows.append((9, 1, date(2024, 1, 9), "EURO", "199.5", "200", "200.5"))
    marked = outliers.mark_outliers(quotes(spark, rows))
    assert marked.filter("is_outlier").count() == 0


def test_change_over_missing_december(spark):
    monthly = spark.createDataFrame(
        [(1, "EURO", 2002, 12, D("100")), (1, "EURO", 2004, 12, D("121"))],
        "source_id long, currency string, rate_year int, month_num int, avg_central_rate decimal(38,6)",
    )
    out = timeseries.change_report(monthly, date(2024, 7, 12)).orderBy("rate_year").collect()
    assert out[0].change_text is None and out[1].change_text == "21.00%"


def test_reciprocal_change(spark):
    monthly = spark.createDataFrame(
        [(1, "USD", 2002, 12, D("126.387058")), (1, "USD", 2003, 12, D("136.719285")), (1, "USD", 2004, 12, D("0"))],
        "source_id long, currency string, rate_year int, month_num int, avg_central_rate decimal(38,6)",
    )
    out = timeseries.reciprocal_change_report(monthly, date(2024, 7, 12)).orderBy("rate_year").collect()
    assert abs(out[0].reciprocal_rate - 0.0079122025) < 1e-10
    assert out[1].change_text == "-7.56%"
    assert out[2].reciprocal_rate is None and out[2].change_rate is None


def test_latest_verdict_error_wins_ties(spark):
    t = datetime(2024, 1, 1, 12)
    log = spark.createDataFrame(
        [(1, t, "a", "valid", None), (1, t, "b", "error", None), (2, t, "a", None, None),
         (3, t, "a", "error", None), (3, datetime(2024, 2, 1), "b", "valid", None)],
        "quote_id long, reviewed_at timestamp, reviewer string, verdict string, note string",
    )
    out = {r.quote_id: r for r in reviews.latest_verdicts(log).collect()}
    assert set(out) == {1, 3}
    assert out[1].verdict == "error" and out[1].disagreement and out[1].reviews == 2
    assert out[3].verdict == "valid" and out[3].reviewed_at == datetime(2024, 2, 1)


def test_series_gaps_brute_force(spark):
    from datetime import timedelta

    days = [date(2024, 7, 1), date(2024, 7, 2), date(2024, 7, 5), date(2024, 7, 6), date(2024, 7, 15), date(2024, 7, 16)]
    rows = [(i, 1, d, "EURO", "1", "2", "3") for i, d in enumerate(days)]
    out = timeseries.series_gaps(quotes(spark, rows)).collect()[0]

    def weekdays_between(a, b):
        return sum(1 for k in range(1, (b - a).days) if (a + timedelta(k)).weekday() < 5)

    gaps = [weekdays_between(a, b) for a, b in zip(days, days[1:])]
    assert out.missing_business_days == sum(gaps) and out.longest_gap == max(gaps)
    assert out.quoted_days == 6 and out.first_date == days[0] and out.last_date == days[-1]


def test_flat_file_keeps_every_value(spark, scratch):
    """Made-up labels with tabs, quotes, line breaks and spaces, a bad rate and a missing one."""
    from tidyrates.plans.cleaning_jobs import import_flat_file
    from tidyrates.sources.sinks import write_flat_file

    labels = ["", " padded ", "tab\there", 'say "x"', "two\nlines", "cr\r\nlf", "NULL", "back\\slash", "#note", '"']
    made = datetime(2024, 7, 12, 8, 30, 1, 123456)
    good = [(i, 7, date(2024, 7, 12), label, 2024, "July", "1.5000", "2.2500", "3.0001", made) for i, label in enumerate(labels)]
    bad = [(100, 7, date(2024, 7, 12), "EURO", 2024, "July", "1.5000", "n/a", "3.0001", made),
           (101, 7, date(2024, 7, 12), None, 2024, "July", "1.5000", "1.0000", "3.0001", None)]
    write_flat_file(spark.createDataFrame(good + bad, "quote_id long, source_id long, rate_date date, currency string, rate_year short, "
                    "rate_month string, buying_rate string, central_rate string, selling_rate string, captured_at timestamp"), f"{scratch}/text")
    rows = import_flat_file(spark, f"{scratch}/text", scratch).orderBy("quote_id").collect()
    assert [tuple(r) for r in rows] == [(*r[:6], *map(D, r[6:9]), r[9]) for r in good]
    misfits = spark.read.parquet(f"{scratch}/import_flat_file-*/misfits").collect()
    assert len(misfits) == 1 and "n/a" in misfits[0].record
    assert spark.read.parquet(f"{scratch}/import_flat_file-*/quarantine").first().null_fields == ["currency"]


def test_late_rows_brute_force(spark):
    """A made-up feed where many rows arrive in one burst; checked against a direct computation."""
    from datetime import timedelta

    from tidyrates.operators import feed

    base = datetime(2024, 6, 3, 8)
    rows = []
    for i in range(400):
        t = base + timedelta(seconds=i // 2)  # pairs share an arrival time
        d = date(2024, 6, 3) + timedelta(days=(i * 37) % 60)
        rows.append((1, "EURO", d, D("1"), D("1"), D("1"), t))
    df = spark.createDataFrame(rows, "source_id long, currency string, rate_date date, buying_rate decimal(18,4), "
                                     "central_rate decimal(18,4), selling_rate decimal(18,4), received_at timestamp")
    got = sorted((r.rate_date, r.received_at, r.watermark_date) for r in feed.late_rows(df.repartition(7), 10).collect())
    expected = []
    for _, _, d, _, _, _, t in rows:
        earlier = [e for _, _, e, _, _, _, u in rows if u < t]
        if earlier and d < max(earlier) - timedelta(days=10):
            expected.append((d, t, max(earlier)))
    assert got == sorted(expected)
