"""Laws of the cleaning job, approximate bounds, the model's held-out accuracy and plan shape."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tidyrates.config import QUOTE_KEY, RATE_COLUMNS, CleaningConfig
from tidyrates.operators import cleaning, outliers, profiling
from tidyrates.plans import cleaning_jobs, profile_jobs, review_jobs, stats_jobs
from tidyrates.plans.stages import QuoteStages
from tidyrates.sources.extract import read_extract, read_table


def test_keys_unique_and_steps_idempotent(spark, small_dir):
    st = QuoteStages.from_folder(spark, small_dir)
    cleaned = st.cleaned
    assert cleaned.count() == cleaned.select(*QUOTE_KEY).distinct().count()
    unique = st.unique
    assert cleaning.first_per_key(unique).exceptAll(unique).count() == 0
    repaired = st.repaired
    assert cleaning.repair_calendar(repaired).exceptAll(repaired).count() == 0
    relabelled = cleaning.standardize_labels(st.labelled)
    assert relabelled.exceptAll(st.labelled).count() == 0


def test_currencies_are_those_of_the_prepared_rows(spark, scratch):
    """A label whose quotes all lie in a sparse year is left out, although it is not rare."""
    day = lambda year, n: dt.date(year, 3, 1) + dt.timedelta(days=n)
    rows = [(day(2020, n), "euro " if n % 2 else "Yen", 1) for n in range(40)] + [(day(2019, 0), "Peso", source) for source in (1, 1, 2)]
    quotes = [(i, source, d, label, d.year, d.strftime("%B"), 1, 1, 1, None) for i, (d, label, source) in enumerate(rows)]
    schema = "quote_id long, source_id long, rate_date date, currency string, rate_year int, rate_month string, buying_rate int, central_rate int, selling_rate int, captured_at timestamp"
    st = QuoteStages(spark.createDataFrame(quotes, schema), CleaningConfig(min_year_share=Decimal("0.06")))
    labels = sorted(r.currency for r in st.currencies.collect())
    assert labels == sorted(r.currency for r in st.prepared.select("currency").distinct().collect()) == ["EURO", "YEN"]


def test_shares_and_their_totals_come_from_the_same_counts(spark, small_dir):
    """The extract is read for the labels, for the years and for the rows themselves, not once more for each total."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        st = QuoteStages.from_folder(spark, small_dir)
        scans = [_plan(stage).count("FileScan") for stage in (st.labelled, st.rare, st.currencies, st.prepared, st.sparse)]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert scans == [2, 2, 2, 3, 3]


def test_key_counts_are_those_of_the_unique_rows(spark):
    """Repeated keys count once, the first and last days of a month each count, and so do quotes without a source."""
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 31), dt.date(2020, 1, 31), dt.date(2020, 3, 31), dt.date(2021, 1, 1)]
    rows = [(source, day) for source in (1, 2, None) for day in days]
    quotes = [(i, source, day, "Euro", day.year, day.strftime("%B"), 1, 1, 1, None) for i, (source, day) in enumerate(rows)]
    schema = "quote_id long, source_id long, rate_date date, currency string, rate_year int, rate_month string, buying_rate int, central_rate int, selling_rate int, captured_at timestamp"
    st = QuoteStages(spark.createDataFrame(quotes, schema))
    assert sorted(map(tuple, st.key_counts.collect())) == [("EURO", 2020, 9), ("EURO", 2021, 3)]
    plan = _plan(st.key_counts)
    assert "rate_date" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_error_model_trains_on_stored_rows(spark, small_dir, monkeypatch):
    """Training reads the reviewed quotes, not all quotes, however often it reads them."""
    seen = []
    train = review_jobs.error_model.train_error_model
    monkeypatch.setattr(review_jobs.error_model, "train_error_model", lambda rows: seen.append(_plan(rows)) or train(rows))
    review_jobs.quote_error_model(spark, small_dir)
    assert "Join" not in seen[0]


def test_audit_laws(spark, small_dir):
    audit = {r.stage: r for r in cleaning_jobs.cleaning_audit(spark, small_dir).collect()}
    order = ["raw", "loaded", "dated", "labelled", "unique", "repaired", "prepared", "cleaned"]
    rows = [audit[s].rows for s in order]
    assert rows == sorted(rows, reverse=True)
    assert audit["repaired"].rows == audit["unique"].rows and audit["cleaned"].rows == audit["prepared"].rows
    rejects = cleaning_jobs.cleaning_rejects(spark, small_dir)
    cleaned = QuoteStages.from_folder(spark, small_dir).cleaned
    assert rejects.count() + cleaned.count() == read_extract(spark, small_dir).count()
    assert rejects.join(cleaned, "quote_id", "inner").count() == 0


def test_series_do_not_affect_each_other(spark, small_dir):
    """Cleaning one series' quotes together with all others gives the same values as
    cleaning the whole table, once label and year shares are fixed by the full table."""
    st = QuoteStages.from_folder(spark, small_dir)
    one = st.prepared.select("source_id", "currency").distinct().orderBy("source_id", "currency").first()
    cond = (F.col("source_id") == one.source_id) & (F.col("currency") == one.currency)
    alone = outliers.detect_and_repair(outliers.by_series(st.prepared.filter(cond)))
    together = st.outlier_pass.filter(cond)
    cols = ["quote_id", *RATE_COLUMNS, "is_outlier"]
    assert alone.select(*cols).exceptAll(together.select(*cols)).count() == 0
    assert together.select(*cols).exceptAll(alone.select(*cols)).count() == 0


def test_results_do_not_depend_on_partitions(spark, small_dir):
    a = QuoteStages.from_folder(spark, small_dir).cleaned
    b = QuoteStages(read_extract(spark, small_dir).repartition(3), QuoteStages.from_folder(spark, small_dir).config).cleaned
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_iterative_repair_first_round_equals_cleaned(spark, small_dir):
    it = cleaning_jobs.iterative_outlier_repair(spark, small_dir)
    rounds = {r[0] for r in it.select("rounds").distinct().collect()}
    assert len(rounds) == 1 and 1 <= rounds.pop() <= 10
    st = QuoteStages.from_folder(spark, small_dir)
    once = st.cleaned.select("quote_id", *RATE_COLUMNS)
    single = QuoteStages.from_folder(spark, small_dir, st.config.__class__(max_repair_rounds=1))
    one_round = cleaning_jobs.iterative_outlier_repair(spark, small_dir, single.config).select("quote_id", *RATE_COLUMNS)
    assert once.exceptAll(one_round).count() == 0
    assert it.count() == st.prepared.count()


def test_settled_years_take_no_part_in_later_repairs(spark, small_dir, monkeypatch):
    """Later rounds write fewer rows, and the result is that of repeating each round on all rows."""
    written, write = [], cleaning_jobs.materialize
    monkeypatch.setattr(cleaning_jobs, "materialize", lambda *args: written.append(write(*args)) or written[-1])
    found = cleaning_jobs.iterative_outlier_repair(spark, small_dir)
    sizes = [rows.count() for rows in written]
    assert len(sizes) > 1 and all(10 * size < sizes[0] for size in sizes[1:])
    rows = QuoteStages.from_folder(spark, small_dir).prepared.withColumn("repairs", F.lit(0)).localCheckpoint()
    for _ in sizes:
        step = outliers.detect_and_repair(outliers.by_series(rows)).withColumn("repairs", F.col("repairs") + F.col("is_outlier").cast("int"))
        rows = step.select(*rows.columns).localCheckpoint()
    columns = ["quote_id", *RATE_COLUMNS, "repairs"]
    assert rows.count() == found.count() and rows.select(*columns).exceptAll(found.select(*columns)).isEmpty()


def test_calendar_coverage_counts_each_row_once(spark):
    """The plan does not multiply the rows to count distinct months and weeks."""
    days = [dt.date(2000, 1, 1), dt.date(2000, 1, 1), dt.date(2000, 1, 2), dt.date(2000, 12, 31)]  # this year has 54 weeks
    rows = spark.createDataFrame([(1, "EURO", 2000, day) for day in days] + [(2, "EURO", 2000, None)], "source_id long, currency string, rate_year int, rate_date date")
    found = profiling.calendar_coverage(rows)
    assert sorted(tuple(r)[3:] for r in found.collect()) == [(1, 0, 0), (4, 2, 3)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_approx_quartiles_rank_bound(spark, medium_dir):
    st = QuoteStages.from_folder(spark, medium_dir)
    approx = stats_jobs.approx_quartiles_by_year(spark, medium_dir)
    long = st.prepared.select(
        "source_id", "currency", "rate_year",
        F.inline(F.array(*[F.struct(F.lit(c).alias("rate_column"), F.col(c).alias("v")) for c in RATE_COLUMNS])),
    )
    j = long.join(approx, ["source_id", "currency", "rate_year", "rate_column"])
    for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        # Ranks a value can take: (count below, count at or below]
        r = j.groupBy("source_id", "currency", "rate_year", "rate_column", "observations").agg(
            F.count_if(F.col("v") < F.col(q)).alias("lo"), F.count_if(F.col("v") <= F.col(q)).alias("hi")
        )
        bad = r.filter(
            (F.col("hi") == F.col("lo"))
            | ((F.col("lo") + 1 - F.lit(p) * F.col("observations")) > 0.01 * F.col("observations") + 1)
            | ((F.lit(p) * F.col("observations") - F.col("hi")) > 0.01 * F.col("observations") + 1)
        )
        assert bad.count() == 0, q


def test_approx_distinct_within_bound(spark, medium_dir):
    labelled = QuoteStages.from_folder(spark, medium_dir).labelled
    exact = labelled.groupBy("source_id").agg(F.count_distinct("rate_date", "currency").alias("exact"))
    approx = stats_jobs.approx_distinct_keys(spark, medium_dir)
    for r in approx.join(exact, "source_id").collect():
        assert r.approx_keys <= r.rows
        assert abs(r.approx_keys - r.exact) <= 0.05 * r.exact


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_error_model_held_out_auc(spark, medium_dir, scratch):
    scores = review_jobs.quote_error_model(spark, medium_dir, model_dir=f"{scratch}/model")
    assert scores.count() == QuoteStages.from_folder(spark, medium_dir).prepared.count()
    verdicts = review_jobs.latest_review_verdicts(spark, medium_dir).filter(F.col("quote_id") % 5 == 0)
    pairs = [(r.error_score, r.verdict == "error") for r in scores.join(verdicts, "quote_id").collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert _auc(pairs) >= 0.85


def test_column_metadata(spark, small_dir):
    rows = cleaning_jobs.column_metadata(spark, small_dir).orderBy("position").collect()
    assert [r.data_type for r in rows] == [
        "bigint", "bigint", "date", "string", "smallint", "string",
        "decimal(18,4)", "decimal(18,4)", "decimal(18,4)", "timestamp",
    ]
    assert all(r.nullable for r in rows) and rows[0].position == 1


def test_extract_read_fails_on_type_mismatch(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "quote_id string, source_id string")
    bad.write.parquet(f"{scratch}/rate_quotes.parquet")
    with pytest.raises(Exception):
        read_extract(spark, scratch).collect()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_partitioned(spark, small_dir):
    cleaned = QuoteStages.from_folder(spark, small_dir).cleaned
    plan = _plan(cleaned)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every window over quote rows is partitioned (a window without keys would run in one task).
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and not line.split("windowspecdefinition(")[1].startswith("specifiedwindowframe")


def test_date_filter_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(profile_jobs.future_rows(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [" in plan and "GreaterThan(rate_date" in plan


def test_feed_tables_read(spark, small_dir):
    assert read_table(spark, small_dir, "rate_feed").count() > 0
    assert math.isfinite(read_table(spark, small_dir, "rate_sources").count())


def test_label_case_and_outer_spaces_do_not_matter(spark, small_dir):
    raw = read_extract(spark, small_dir)
    varied = raw.withColumn(
        "currency",
        F.when(F.col("quote_id") % 2 == 0, F.lower("currency")).otherwise(F.concat(F.lit("  "), F.col("currency"), F.lit(" "))),
    )
    config = QuoteStages.from_folder(spark, small_dir).config
    a = QuoteStages(raw, config).cleaned
    b = QuoteStages(varied, config).cleaned
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_outlier_steps_reuse_the_series_partitioning(spark, small_dir):
    """Rows are repartitioned by series once, for fences and repair together; the fence
    aggregate and the neighbour window add no exchange, and no join."""
    import re

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(QuoteStages.from_folder(spark, small_dir).outlier_pass)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not re.search(r"hashpartitioning\(source_id#\d+L?, currency#\d+, rate_year", plan)
    above = plan.split("REPARTITION_BY_COL")[0].rsplit("Exchange", 1)[0]
    assert "Window" in above and "Exchange" not in above and "SortMergeJoin" not in above


def test_work_table_has_old_rates_only_where_repaired(spark, small_dir, scratch):
    from tidyrates.plans.cleaning_jobs import run_cleaning

    passed = spark.read.parquet(run_cleaning(spark, small_dir, out_dir=scratch)["outlier_pass"])
    assert passed.where("is_outlier").count() > 0
    assert passed.where("is_outlier <> (old_central_rate is not null)").count() == 0
