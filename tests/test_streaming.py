"""The feed streams give the batch results, whatever the micro-batches, and survive restarts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff
from tidyrates.config import CleaningConfig
from tidyrates.operators import feed
from tidyrates.plans.cleaning_jobs import CLEAN_RATES_SQL
from tidyrates.plans.stages import QuoteStages
from tidyrates.sources.extract import read_table
from tidyrates.streaming.feed_jobs import FEED_LATEST_QUOTES_SQL, LATE_FEED_ROWS_SQL, FeedStreams


def _split_feed(spark, data_dir, folder, parts):
    """Write the feed as ``parts`` files in arrival order, as a landing folder would receive it."""
    rows = read_table(spark, data_dir, "rate_feed")
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/landing/part-{i:03d}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _streams(spark, data_dir, scratch, pattern):
    cleaned = QuoteStages.from_folder(spark, data_dir).cleaned
    currencies = feed.known_currencies(cleaned).cache()
    sources = read_table(spark, data_dir, "rate_sources").select("source_id")
    return FeedStreams(spark, pattern, sources, currencies, f"{scratch}/state", files_per_batch=1)


def test_stream_in_batches_equals_batch_result(spark, small_dir, scratch):
    _split_feed(spark, small_dir, scratch, 4)
    streams = _streams(spark, small_dir, scratch, f"{scratch}/landing/*/*.parquet")
    streams.run_validation()
    streams.run_latest()
    assert diff(streams.latest(), small_dir, FEED_LATEST_QUOTES_SQL) is None
    assert diff(streams.late(), small_dir, LATE_FEED_ROWS_SQL) is None
    batch_monthly = feed.monthly_from_latest(streams.latest())
    assert streams.monthly().exceptAll(batch_monthly).count() == 0
    assert batch_monthly.exceptAll(streams.monthly()).count() == 0
    # A restart with nothing new changes nothing.
    before = streams.latest().count()
    streams.run_latest()
    assert streams.latest().count() == before


def test_backlog_of_small_files_is_one_batch(spark, small_dir, scratch):
    _split_feed(spark, small_dir, scratch, 4)
    sources = read_table(spark, small_dir, "rate_sources").select("source_id")
    streams = FeedStreams(spark, f"{scratch}/landing/*/*.parquet", sources, QuoteStages.from_folder(spark, small_dir).currencies, f"{scratch}/state")
    streams.run_latest()
    assert set(streams._latest.versions().values()) == {0}
    assert diff(streams.latest(), small_dir, FEED_LATEST_QUOTES_SQL) is None


def test_stream_resumes_after_a_stop(spark, small_dir, scratch):
    """Half the files arrive, the job stops, the rest arrive, the job resumes from its checkpoint."""
    all_parts = _split_feed(spark, small_dir, f"{scratch}/all", 4)
    import shutil

    streams = _streams(spark, small_dir, scratch, f"{scratch}/arrived/*/*.parquet")
    for p in all_parts[:2]:
        shutil.copytree(p, f"{scratch}/arrived/{p.rsplit('/', 1)[1]}")
    streams.run_validation()
    streams.run_latest()
    for p in all_parts[2:]:
        shutil.copytree(p, f"{scratch}/arrived/{p.rsplit('/', 1)[1]}")
    streams.run_validation()
    streams.run_latest()
    assert diff(streams.latest(), small_dir, FEED_LATEST_QUOTES_SQL) is None
    assert diff(streams.late(), small_dir, LATE_FEED_ROWS_SQL) is None


def test_continuous_merge_equals_batch_merge(spark, small_dir, scratch):
    """Merging micro-batch by micro-batch, with a restart in between, gives the one-shot merge."""
    import shutil

    from tidyrates.streaming.feed_jobs import MERGE_FEED_INTO_RATES_SQL

    all_parts = _split_feed(spark, small_dir, f"{scratch}/all", 4)
    streams = _streams(spark, small_dir, scratch, f"{scratch}/arrived/*/*.parquet")
    streams.write_base(QuoteStages.from_folder(spark, small_dir).cleaned)
    for p in all_parts[:2]:
        shutil.copytree(p, f"{scratch}/arrived/{p.rsplit('/', 1)[1]}")
    streams.run_merge()
    for p in all_parts[2:]:
        shutil.copytree(p, f"{scratch}/arrived/{p.rsplit('/', 1)[1]}")
    streams.run_merge()
    assert diff(streams.merged(), small_dir, MERGE_FEED_INTO_RATES_SQL) is None


def test_feed_jobs_count_the_quotes_once(spark, small_dir):
    """The labels and years to keep come from the counts that the known currencies were taken from."""
    stages = FeedStreams.for_folder(spark, small_dir).stages
    read = stages.kept_labels.inputFiles() + stages.kept_years.inputFiles()
    assert read and not [path for path in read if "rate_quotes" in path]
    assert diff(stages.cleaned, small_dir, CLEAN_RATES_SQL) is None


def test_feed_repair_takes_neighbours_from_other_years(spark):
    """The quotes next to the feed's year stand in for its missing neighbours, and are found without sorting the history."""
    schema = "source_id long, rate_date date, currency string, quote_id long, rate_year int, rate_month string, buying_rate decimal(18,4), central_rate decimal(18,4), selling_rate decimal(18,4), origin string, received_at timestamp"
    quote = lambda day, rates, origin="history": (1, day, "EURO", None, day.year, day.strftime("%B"), *map(Decimal, rates), origin, None)
    year = [quote(dt.date(2024, 1, 1), (1, 50, 900), "feed_new")] + [quote(dt.date(2024, 1, day), (10, 10, 10)) for day in range(2, 12)]
    others = [quote(dt.date(2022, 5, 2), (7, 7, 7)), quote(dt.date(2023, 5, 2), (20, 30, 40)), quote(dt.date(2025, 1, 1), (5, 5, 5))]
    repaired = feed.repair_feed_rows(spark.createDataFrame(year, schema), spark.createDataFrame(others, schema), 2024, CleaningConfig())
    rows = repaired.where("repaired").collect()
    assert [(r.rate_date, r.buying_rate, r.central_rate, r.selling_rate) for r in rows] == [(dt.date(2024, 1, 1), 15, 20, 25)]
    assert repaired.count() == len(year)
    assert "SortAggregate" not in repaired._jdf.queryExecution().executedPlan().toString()
