"""Reading and writing tables: wrong types, missing folders, labels in reports and repeated runs."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tidyrates.operators import feed
from tidyrates.plans import report_jobs
from tidyrates.plans.stages import QuoteStages
from tidyrates.sources.extract import read_flat_file, read_table
from tidyrates.sources import sinks, versions
from tidyrates.streaming import feed_jobs


@pytest.mark.parametrize(
    "change",
    [
        lambda t: t.withColumn("rate_year", F.col("rate_year").cast("int")),
        lambda t: t.withColumn("buying_rate", F.col("buying_rate").cast("decimal(18,2)")),
        lambda t: t.drop("selling_rate"),
    ],
)
def test_stored_types_must_match(spark, small_dir, scratch, change):
    change(read_table(spark, small_dir, "rate_quotes").limit(5)).write.parquet(f"{scratch}/rate_quotes.parquet")
    with pytest.raises(TypeError, match="not stored as declared"):
        read_table(spark, scratch, "rate_quotes")


class Stopped(Exception):
    """Stands for the end of a driver in the middle of a write."""


@pytest.fixture()
def stop_writes(monkeypatch):
    """Let the n-th write of a stored table break off, before it starts or after its files are in place."""

    def stop(at, after):
        done, write = [0], sinks.write_table

        def broken(df, path, partition_by=None, mode="error"):
            done[0] += 1
            if done[0] == at and not after:
                raise Stopped
            write(df, path, partition_by, mode)
            if done[0] == at:
                for mark in glob.glob(f"{path}/_SUCCESS"):
                    os.remove(mark)  # made by this test's own write
                raise Stopped

        monkeypatch.setattr(versions, "write_table", broken)

    yield stop


def _months_of(rows):
    return sorted((r.rate_date.month, r.source_id) for r in rows.collect())


@pytest.mark.parametrize("at", [1, 2])
@pytest.mark.parametrize("after", [False, True])
def test_interrupted_month_write_is_repeated(spark, scratch, stop_writes, monkeypatch, at, after):
    rows = lambda *pairs: spark.createDataFrame([(s, dt.date(2024, m, 1)) for m, s in pairs], "source_id long, rate_date date")
    table = versions.MonthTable(spark, scratch, rows((1, 1)).schema)
    table.write(rows((1, 1), (2, 2)), 0)
    with monkeypatch.context():
        stop_writes(at, after)
        with pytest.raises(Stopped):
            table.write(rows((2, 20), (3, 30)), 1)
        monkeypatch.undo()
    again = versions.MonthTable(spark, scratch, table.schema)
    assert _months_of(again.read()) == [(1, 1), (2, 2)]
    for _ in range(2):  # the second time the batch is known to be written
        again.write(rows((2, 20), (3, 30)), 1)
        assert _months_of(again.read()) == _months_of(table.read()) == [(1, 1), (2, 20), (3, 30)]
    assert _months_of(again.read(version=0)) == [(1, 1), (2, 2)]


def test_appended_rows_stay_the_same_as_parts_are_merged(spark, scratch):
    table = versions.BatchTable(spark, scratch, spark.range(1).schema)
    for batch in range(2 * versions.MERGED + 3):
        table.append(spark.range(batch, batch + 1), batch)
        table.append(spark.range(99, 100), batch)
    assert sorted(r.id for r in table.read().collect()) == list(range(2 * versions.MERGED + 3))
    assert len(table.parts()) < versions.MERGED


def test_many_writes_leave_as_many_files_to_read(spark, scratch):
    """The hundredth batch opens no more files than the tenth."""
    rows = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (1, 2)], "rate_date date")
    table, opened = versions.MonthTable(spark, scratch, rows.schema), {}
    table.write(rows, 0)
    for batch in range(1, 100):
        table._publish([part._replace(batch_id=batch) for part in table.parts()])
        opened[batch + 1] = len(table.read().inputFiles())
    assert opened[10] == opened[100] and versions.MonthTable(spark, scratch, rows.schema).newest() == 99


@pytest.mark.parametrize("at", [4, 11])
def test_interrupted_append_job_gives_the_right_table(spark, small_dir, scratch, stop_writes, monkeypatch, at):
    """The job breaks off at one of its writes; the next run ends with every key once."""
    with monkeypatch.context():
        stop_writes(at, at % 2 == 0)
        with pytest.raises(Exception):
            feed_jobs.append_new_quotes(spark, small_dir, out_dir=scratch)
        monkeypatch.undo()
    feed_jobs.append_new_quotes(spark, small_dir, out_dir=scratch)
    target = versions.MonthTable(spark, f"{scratch}/cleaned_quotes", feed_jobs._TARGET_SCHEMA).read()
    cleaned = QuoteStages.from_folder(spark, small_dir).cleaned
    new = duckdb_rows(small_dir, feed_jobs.APPEND_NEW_QUOTES_SQL)[1]
    assert target.count() == cleaned.count() + len(new) == target.select("source_id", "rate_date", "currency").distinct().count()


def test_watermark_survives_a_batch_without_accepted_rows(spark):
    day = lambda d: dt.date(2024, 6, d)
    rows = spark.createDataFrame([(dt.datetime(2024, 6, 20), day(19)), (dt.datetime(2024, 6, 21), day(20))], "received_at timestamp, rate_date date")
    state = feed.merge_watermark_state(feed.watermark_state(rows.limit(0)), feed.watermark_state(rows)).first()
    assert (state.before_last, state.at_last) == (day(19), day(20))


def test_reports_keep_labels_as_they_are(spark, scratch):
    labels = ["", "NULL", "two\nlines", None, " padded "]
    report = report_jobs._exported(spark, spark.createDataFrame([(x,) for x in labels], "currency string"), "labels", scratch)
    assert sorted(map(repr, (r.currency for r in report.collect()))) == sorted(map(repr, labels))


def test_large_flat_files_are_divided(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_RECORDS", 10)
    rows = spark.createDataFrame([(i, "two\nlines") for i in range(25)], "n long, label string").coalesce(1)
    sinks.write_flat_file(rows, f"{scratch}/text")
    found = read_flat_file(spark, f"{scratch}/text", rows.schema)
    assert len(found.inputFiles()) == 3
    assert sorted((r.n, r.label) for r in found.collect()) == [(i, "two\nlines") for i in range(25)]


def test_second_append_adds_nothing(spark, small_dir, scratch):
    assert feed_jobs.append_new_quotes(spark, small_dir, out_dir=scratch).count() > 0
    assert feed_jobs.append_new_quotes(spark, small_dir, out_dir=scratch).count() == 0
