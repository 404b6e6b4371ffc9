"""Jobs over a few made-up quotes, with the expected rows worked out by hand from each job's rules."""

from datetime import date as d
from datetime import datetime as ts
from decimal import Decimal as D

import pytest

from tidyrates.plans import cleaning_jobs, profile_jobs, report_jobs, review_jobs, stats_jobs
from tidyrates.sources.extract import SCHEMAS
from tidyrates.streaming import feed_jobs


def quote(quote_id, source, day, currency, year, month, *rates):
    return (quote_id, source, day, currency, year, month, *[None if r is None else D(r) for r in rates], ts(2024, 7, 12))


def offer(source, currency, day, rate, received):
    return (source, currency, day, D(rate), D(rate), D(rate), ts(2024, 7, received))


QUOTES = [
    quote(1, 1, d(2024, 7, 10), " euro ", 2024, "July", 10, 10, 10),
    quote(2, 1, d(2024, 7, 9), "EUROS", 2023, "July", 20, 20, 20),  # wrong year
    quote(3, 1, d(2024, 7, 10), "EURO", 2024, "July", 11, 11, 11),  # repeats quote 1's day
    quote(4, 1, d(2024, 7, 7), "EURO", 2024, "July", 12, 12, 12),  # a Sunday
    quote(5, 1, d(2024, 7, 15), "EURO", 2024, "July", 13, 13, 13),  # after the extraction day
    quote(6, 1, d(2024, 7, 8), "EURO", 2024, "July", 14, None, 14),
    quote(7, 2, d(2023, 12, 29), "US DOLLAR", 2023, "December", 30, 32, 34),
]
FEED = [
    offer(1, "euros", d(2024, 7, 10), 15, 20),  # restates quote 1
    offer(1, "EURO", d(2024, 7, 16), 17, 21),
    offer(1, "EURO", d(2024, 7, 16), 16, 19),  # an older version, delivered late
    offer(1, "EURO", d(2024, 7, 16), 17, 21),  # delivered again
    offer(9, "EURO", d(2024, 7, 16), 1, 22),
    offer(1, "EURO", d(2024, 7, 14), 1, 22),
    offer(1, "PESO", d(2024, 7, 16), 1, 22),
    offer(1, None, d(2024, 7, 16), 1, 22),
]
SOURCES = [(1, "A", "north", "X", "page"), (2, "B", None, "Y", "page")]
REVIEWS = [(1, ts(2024, 7, 13), "r", "valid", None), (7, ts(2024, 7, 13), "r", "error", None)]


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quotes"))
    for name, rows in (("rate_quotes", QUOTES), ("rate_feed", FEED), ("rate_sources", SOURCES), ("quote_reviews", REVIEWS)):
        write(spark, path, name, rows)
    return path


def values(df):
    """Rows as text, in a fixed order; decimals without trailing zeros."""
    plain = lambda v: f"{float(v):.4f}" if isinstance(v, D | float) else str(v)
    return sorted(" ".join(map(plain, row)) for row in df.collect())


EXPECTED = {
    profile_jobs.date_range: ["2023-12-29 2024-07-15 6"],
    profile_jobs.weekday_profile: ["Friday 6 1 0.1667 16.67%", "Monday 2 1 0.1667 16.67%", "Sunday 1 1 0.1667 16.67%",
                                   "Tuesday 3 1 0.1667 16.67%", "Wednesday 4 2 0.3333 33.33%"],
    profile_jobs.label_profile: [" euro  5 1", "EURO 4 3", "EUROS 5 1", "US DOLLAR 9 1"],
    profile_jobs.category_share: ["EURO 3 0.7500 75.00%", "US DOLLAR 1 0.2500 25.00%"],
    profile_jobs.label_repair_map: [" euro  EURO 1 True", "EURO EURO 1 True", "EUROS EURO 1 True", "US DOLLAR US DOLLAR 1 True"],
    profile_jobs.key_uniqueness: ["Distinct 3", "Total 4"],
    profile_jobs.duplicate_rows: ["3 1 2024-07-10 EURO 1 False"],
    profile_jobs.calendar_mismatches: ["2 2024-07-09 EURO 2023 2024 July July"],
    profile_jobs.consistency_summary: ["Consistent 2", "Inconsistent 1"],
    profile_jobs.year_share_deviation: ["2023 1 0.3333 0.5000 0.1667", "2024 2 0.6667 0.5000 0.1667"],
    profile_jobs.month_share_deviation: ["December 1 0.3333 0.5000 0.1667", "July 2 0.6667 0.5000 0.1667"],
    profile_jobs.calendar_coverage: ["1 EURO 2024 2 1 1", "2 US DOLLAR 2023 1 1 1"],
    stats_jobs.median_spread_by_year: ["1 EURO 2024 2 15.0000 15.0000 15.0000 0", "2 US DOLLAR 2023 1 30.0000 32.0000 34.0000 4"],
    stats_jobs.quotes_with_group_stats: ["1 1 EURO 2024 10.0000 2 10.0000 20.0000 15.0000 7.0711",
                                         "2 1 EURO 2024 20.0000 2 10.0000 20.0000 15.0000 7.0711",
                                         "7 2 US DOLLAR 2023 32.0000 1 32.0000 32.0000 32.0000 None"],
    report_jobs.period_end_rates: ["1 EURO 2024 7 2 15.0000 15.0000 15.0000", "2 US DOLLAR 2023 12 1 30.0000 32.0000 34.0000"],
    report_jobs.series_sequence: ["1 1 EURO 2024-07-10 1", "2 1 EURO 2024-07-09 2", "7 2 US DOLLAR 2023-12-29 1"],
    report_jobs.region_year_coverage: ["None 2023 1 1 1", "north 2024 1 1 2"],
    review_jobs.review_agreement: ["2023 False error 1", "2024 False valid 1"],
    cleaning_jobs.series_quality_scorecard: ["1 EURO 5 3 False 1 1 0 0 2", "2 US DOLLAR 1 1 False 0 0 0 0 1"],
    feed_jobs.feed_restatements: ["1 2024-07-10 EURO 1 10.0000 10.0000 10.0000 15.0000 15.0000 15.0000 0.5000"],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, folder, job):
    assert values(job(spark, folder)) == EXPECTED[job]


def test_rows_set_aside(spark, folder):
    assert [(r.quote_id, r.null_fields) for r in cleaning_jobs.null_rows(spark, folder).collect()] == [(6, ["central_rate"])]
    assert [r.quote_id for r in profile_jobs.future_rows(spark, folder).collect()] == [5]
    reasons = sorted((r.source_id, str(r.currency), r.reason) for r in feed_jobs.feed_quarantine(spark, folder).collect())
    assert reasons == [(1, "EURO", "sunday"), (1, "None", "null_field"), (1, "PESO", "unknown_currency"), (9, "EURO", "unknown_source")]


def test_feed_jobs_resume_in_a_kept_folder(spark, scratch):
    """The feed arrives in three parts; each job is started anew after every part and ends with the whole result."""
    for name, rows in (("rate_quotes", QUOTES), ("rate_sources", SOURCES)):
        write(spark, scratch, name, rows)
    for part in (FEED[:2], FEED[2:3], FEED[3:]):
        write(spark, scratch, "rate_feed", part)
        latest = feed_jobs.feed_latest_quotes(spark, scratch, out_dir=f"{scratch}/out")
        merged = feed_jobs.merge_feed_into_rates(spark, scratch, out_dir=f"{scratch}/out")
    assert values(latest) == ["1 2024-07-10 EURO 15.0000 15.0000 15.0000 2024-07-20 00:00:00 1",
                              "1 2024-07-16 EURO 17.0000 17.0000 17.0000 2024-07-21 00:00:00 2"]
    assert values(merged) == ["1 2024-07-09 EURO 2 2024 July 20.0000 20.0000 20.0000 history",
                              "1 2024-07-10 EURO 1 2024 July 15.0000 15.0000 15.0000 feed_update",
                              "1 2024-07-16 EURO None 2024 July 17.0000 17.0000 17.0000 feed_new",
                              "2 2023-12-29 US DOLLAR 7 2023 December 30.0000 32.0000 34.0000 history"]
    assert values(feed_jobs.feed_monthly_average(spark, scratch, out_dir=f"{scratch}/out")) == ["1 EURO 2024 7 2 16.0000 16.0000 16.0000"]


def test_sparse_years_go(spark, scratch):
    """A hundred and one quotes: the only one of 2003 is under 1% of them."""
    days = [d(2003, 12, 31), *(d(2024, 1 + i // 25, 1 + i % 25) for i in range(116))]
    rows = [quote(i, 1, day, "EURO", day.year, f"{day:%B}", 1, 1, 1) for i, day in enumerate(days) if day.weekday() != 6]
    write(spark, scratch, "rate_quotes", rows)
    assert len(rows) == 101
    assert sorted(r.quote_id for r in cleaning_jobs.drop_sparse_years(spark, scratch).collect()) == [row[0] for row in rows[1:]]
    assert values(profile_jobs.period_counts(spark, scratch)) == ["2003-12 1"]
    assert values(profile_jobs.period_counts(spark, scratch, 2024))[0] == "2024-01 22"  # the 25 first days without three Sundays


def test_newest_rows_come_first(spark, folder):
    """Dates to come count too; of two quotes on one day the lower id comes first."""
    newest = [(r.source_id, r.seq, r.quote_id) for r in profile_jobs.latest_rows(spark, folder, 3).collect()]
    assert sorted(newest) == [(1, 1, 5), (1, 2, 1), (1, 3, 3), (2, 1, 7)]


def test_rates_are_described(spark, scratch):
    """Four rates of 1, 2, 4 and 9: quartiles lie between them, and squared distances from the mean of 4 add up to 38."""
    write(spark, scratch, "rate_quotes", [quote(i, 1, d(2024, 7, 1 + i), "SDR", 2024, "July", rate, 5, 5) for i, rate in enumerate((4, 1, 9, 2))])
    described = {r.rate_column: r for r in stats_jobs.describe_rates_by_year(spark, scratch).collect()}
    buying = described["buying_rate"]
    assert (buying.observations, buying.min_rate, buying.max_rate, buying.mean_rate) == (4, 1, 9, 4)
    assert (buying.q1, buying.median, buying.q3) == (1.75, 3, 5.25) and buying.stddev == pytest.approx((38 / 3) ** 0.5)
    assert described["selling_rate"].stddev == 0


def test_silences_are_reported_once(spark, scratch):
    """The feed arrives in four parts.  Source 1 is silent from day 1 to 12, source 2 from day 2 on; a repeated row changes nothing."""
    for name, rows in (("rate_quotes", QUOTES), ("rate_sources", SOURCES)):
        write(spark, scratch, name, rows)
    one, other = (lambda day: offer(1, "EURO", d(2024, 7, 1), 1, day)), (lambda day: offer(2, "US DOLLAR", d(2024, 7, 1), 1, day))
    open_ = "2 US DOLLAR 2024-07-02 00:00:00 2024-07-09 00:00:00 None"
    ended = "1 EURO 2024-07-01 00:00:00 2024-07-08 00:00:00 2024-07-12 00:00:00"
    for part, expected in (([one(1), other(2)], []), ([one(12)], [ended, open_]), ([one(1), one(12), one(19)], [ended, open_]), ([other(30)], None)):
        write(spark, scratch, "rate_feed", part)
        found = values(feed_jobs.feed_silence_alarms(spark, scratch, out_dir=f"{scratch}/out"))
        assert expected is None or found == expected
    assert found == [ended, "1 EURO 2024-07-19 00:00:00 2024-07-26 00:00:00 None", open_.replace("None", "2024-07-30 00:00:00")]


def test_refresh_repairs_feed_quotes_only(spark, scratch):
    """Nine quotes of 100 in June; the feed adds two in July, one of them ten times too high, and later one in January."""
    days = [d(2024, 6, n) for n in (3, 4, 5, 6, 7, 10, 11, 12, 13)]
    write(spark, scratch, "rate_quotes", [quote(i, 1, day, "SDR", 2024, "June", 100, 100, 100) for i, day in enumerate(days)])
    write(spark, scratch, "rate_sources", SOURCES)
    high = (1, "SDR", d(2024, 7, 2), D(100), D(1000), D(100), ts(2024, 7, 3))
    write(spark, scratch, "rate_feed", [offer(1, "SDR", d(2024, 7, 1), 100, 2), high])
    refresh = lambda: values(feed_jobs.refresh_rate_table(spark, scratch, out_dir=f"{scratch}/out"))
    # The last quote of a series has no next one: its own central rate takes that place, also for selling.
    july = "1 SDR 2024 7 2 2 1 100.0000 325.0000 325.0000 None"
    assert refresh() == [july]
    assert refresh() == [july]  # nothing new, nothing changed
    write(spark, scratch, "rate_feed", [offer(1, "SDR", d(2025, 1, 2), 100, 20)])
    assert refresh() == ["1 SDR 2024 7 2 2 1 100.0000 100.0000 100.0000 None", "1 SDR 2025 1 1 1 0 100.0000 100.0000 100.0000 None"]


def test_one_outlier(spark, scratch):
    """Nine quotes of 100; the fifth one's central rate is ten times too high."""
    days = [d(2024, 6, n) for n in (3, 4, 5, 6, 7, 10, 11, 12, 13)]
    write(spark, scratch, "rate_quotes", [quote(i, 1, day, "SDR", 2024, "June", 100, 1000 if i == 4 else 100, 100) for i, day in enumerate(days)])
    assert values(stats_jobs.fence_breaches(spark, scratch)) == ["4 central_rate 2024 1000.0000 100.0000 100.0000 1200"]
    assert values(stats_jobs.outlier_flags_by_column(spark, scratch)) == ["4 central_rate"]
    changed = cleaning_jobs.repair_outliers(spark, scratch, out_dir=f"{scratch}/out")
    assert values(changed) == ["4 1 SDR 2024-06-07 100.0000 1000.0000 100.0000 100.0000 100.0000 100.0000"]
    table = spark.read.parquet(f"{scratch}/out/repair_outliers-*/cleaned")
    assert table.count() == 9 and table.filter("central_rate <> 100").count() == 0
