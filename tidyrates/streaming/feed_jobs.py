"""Streaming jobs over the quote feed, and the batch queries built on their tables.

Streaming queries read the feed folder in arrival order, each with its
own checkpoint, so a stopped job resumes where it stopped:

* the validation stream checks each row against the source list and the
  cleaned currencies (static tables) and writes rejected rows and late rows
  per micro-batch.  The late-row watermark of a batch also depends on the
  arrivals of earlier batches; that summary is one row, written per batch.
* the latest-version stream adds each batch's rows to the distinct accepted rows
  of the months they fall in, and derives those months' latest versions and
  monthly means from them.
* the merge stream puts each batch's latest versions into the cleaned table.

The streams hold no state in memory: what a batch needs from earlier ones is
read from the stored months it touches, so a correction may come at any time.
Every table counts a batch's rows only once its write is complete, and never
twice, so a batch replayed after a failure adds nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyrates.config import QUOTE_KEY, RATE_COLUMNS, SERIES, CleaningConfig
from tidyrates.operators import comparison, feed
from tidyrates.plans.stages import OUTLIER_SQL, STAGES_SQL, QuoteStages, _trunc_mean_sql
from tidyrates.sources.extract import FEED_SCHEMA, QUOTE_SCHEMA, read_table
from tidyrates.sources.sinks import materialize, run_dir
from tidyrates.sources.versions import BatchTable, MonthTable, with_month

DEFAULT = CleaningConfig()
BATCH_SIZE = 1 << 30  # bytes of stored files that one micro-batch takes, a single larger file excepted


def feed_glob(data_dir: str) -> str:
    """Stream source path for the feed file of a data folder (a stream source needs a pattern)."""
    return f"{data_dir.rstrip('/')}/{{rate_feed.parquet}}"


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream: files are taken in arrival order, ``BATCH_SIZE`` or ``files_per_batch`` at a time.

    Every batch rewrites the months it touches, so a backlog of small files is
    taken together: file by file, its cost would grow with the square of their number.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option(*limit)
        .parquet(path)
        .select(*feed.FEED_COLUMNS)
    )


class FeedStreams:
    """The feed's streaming queries and the tables they maintain under ``folder``.

    All progress lies under ``folder``: streams made again with the same
    folder resume where the last run stopped.
    """

    def __init__(self, spark: SparkSession, feed_path: str, sources: DataFrame, currencies: DataFrame,
                 folder: str, delay_days: int = 10, files_per_batch: int | None = None, silent_hours: int = 168,
                 stages: QuoteStages | None = None):
        self.spark = spark
        self.stages = stages
        self.feed_path = feed_path
        self.sources = sources
        self.currencies = currencies
        self.folder = folder.rstrip("/")
        self.delay_days = delay_days
        self.files_per_batch = files_per_batch
        self.silent_hours = silent_hours
        self._quarantine = BatchTable(spark, f"{self.folder}/quarantine", _REJECT_SCHEMA)
        self._late = BatchTable(spark, f"{self.folder}/late", _LATE_SCHEMA)
        self._watermark = BatchTable(spark, f"{self.folder}/watermark", _STATE_SCHEMA)
        self._arrivals = BatchTable(spark, f"{self.folder}/arrivals", _ARRIVAL_SCHEMA)
        self._alarms = BatchTable(spark, f"{self.folder}/alarms", _ALARM_SCHEMA)
        self._resumed = BatchTable(spark, f"{self.folder}/resumed", _RESUMED_SCHEMA)
        self._accepted = MonthTable(spark, f"{self.folder}/accepted", _ACCEPTED_SCHEMA)
        self._latest = MonthTable(spark, f"{self.folder}/latest", _LATEST_SCHEMA)
        self._monthly = MonthTable(spark, f"{self.folder}/monthly", _MONTHLY_SCHEMA)
        self._merged = MonthTable(spark, f"{self.folder}/merged", _MERGED_SCHEMA)
        self._refreshed = MonthTable(spark, f"{self.folder}/refreshed", _REFRESHED_SCHEMA)
        self._averages = MonthTable(spark, f"{self.folder}/averages", _AVERAGES_SCHEMA)

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT,
                   out_dir: str | None = None, job: str = "feed") -> "FeedStreams":
        """Streams over a data folder's feed, validated against its sources and cleaned currencies.

        With ``out_dir``, progress and tables are kept in its ``feed`` folder,
        which all feed jobs share; without it, each call starts anew.  The
        cleaned currencies are computed once and written, so the static side
        of the stream join is a small table, not the cleaning plan.  ``stages`` of
        the result are those of the folder's quotes; they go on from the same counts.
        """
        folder = f"{out_dir.rstrip('/')}/feed" if out_dir else run_dir(spark, job)
        # Outlier repair changes values but drops no row, so the prepared rows carry
        # exactly the cleaned currencies.
        known = BatchTable(spark, f"{folder}/known_currencies", T.StructType([T.StructField("currency", T.StringType())]))
        stages = QuoteStages.from_folder(spark, data_dir, config)
        if known.newest() < 0:
            stages.pin("key_counts", materialize(spark, stages.key_counts, run_dir(spark, "key_counts", folder)))
            known.append(stages.currencies, 0)
        sources = read_table(spark, data_dir, "rate_sources").select("source_id")
        return cls(spark, feed_glob(data_dir), sources, known.read(), folder, stages=stages)

    def _run(self, stream: DataFrame, batch_job, name: str, available_now: bool):
        """Start (or resume) a stream; with ``available_now`` it stops when caught up."""
        writer = stream.writeStream.foreachBatch(batch_job).option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    # -- validation stream --------------------------------------------------------

    def _validate_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = feed.with_reject_reason(batch, self.sources, self.currencies).persist()
        self._quarantine.append(feed.rejected(checked), batch_id)
        acc = feed.accepted(checked)
        prior = self._watermark.read() if self._watermark.parts() else None  # written last: a replayed batch finds the state before it
        self._late.append(feed.late_rows(acc, self.delay_days, prior), batch_id)
        state = feed.watermark_state(acc)
        if prior is not None:
            state = feed.merge_watermark_state(prior, state)
        self._watermark.replace(state, batch_id)
        checked.unpersist()

    def run_validation(self, available_now: bool = True):
        """Sort out rejected rows and find late ones."""
        stream = read_feed_stream(self.spark, self.feed_path, self.files_per_batch)
        return self._run(stream, self._validate_batch, "validation", available_now)

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def late(self) -> DataFrame:
        return self._late.read()

    # -- silences ---------------------------------------------------------------------

    def _silence_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Report series that fell silent, and silences that ended.  The last arrivals are written last, so a replay starts from the same state."""
        rows = rows.persist()
        gaps, arrivals = feed.silences(self._arrivals.read(), rows, self.silent_hours)
        self._alarms.append(gaps.where("not raised"), batch_id)
        self._resumed.append(gaps.where("resumed_at is not null"), batch_id)
        self._arrivals.replace(arrivals, batch_id)
        rows.unpersist()

    def run_silences(self, available_now: bool = True):
        """Watch for series that stop arriving."""
        return self._run(self._accepted_stream(), self._silence_batch, "silences", available_now)

    def alarms(self) -> DataFrame:
        """Every silence reported so far, with the arrival that ended it."""
        return self._alarms.read().join(self._resumed.read(), [*SERIES, "last_received_at"], "left").select(*_ALARM_SCHEMA.fieldNames(), "resumed_at")

    # -- latest versions ------------------------------------------------------------

    def _accepted_stream(self) -> DataFrame:
        stream = read_feed_stream(self.spark, self.feed_path, self.files_per_batch)
        return feed.accepted(feed.with_reject_reason(stream, self.sources, self.currencies))

    def _latest_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        months = _months(rows)
        if months:
            known = self._accepted.read(months)
            self._accepted.write(known.unionByName(rows).distinct(), batch_id)
            versions = self._accepted.read(months)
            self._latest.write(feed.latest_versions(versions), batch_id)
            latest = self._latest.read(months)
            self._monthly.write(feed.monthly_from_latest(latest), batch_id)
        rows.unpersist()

    def run_latest(self, available_now: bool = True):
        """Keep every distinct accepted row and, from those, the latest version per key."""
        return self._run(self._accepted_stream(), self._latest_batch, "latest", available_now)

    def latest(self) -> DataFrame:
        """The latest version per key, after everything streamed so far."""
        return self._latest.read()

    def latest_months(self) -> list[str]:
        """The months in which the feed has quotes."""
        return list(self._latest.versions())

    def monthly(self) -> DataFrame:
        """Monthly means per series over the latest versions, after everything streamed so far."""
        return self._monthly.read()

    # -- continuous merge ------------------------------------------------------------

    def write_base(self, cleaned: DataFrame) -> None:
        """Write the merge target from the cleaned rows, unless an earlier run has done so."""
        if self._merged.newest() < 0:
            history = cleaned.withColumns({"origin": F.lit("history"), "received_at": F.lit(None).cast("timestamp")})
            self._merged.write(history, -1)

    def merged(self) -> DataFrame:
        """The merged table after everything streamed so far."""
        return self._merged.read().drop("received_at")

    def _merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        months = _months(rows)
        if months:
            touched = self._merged.read(months)
            self._merged.write(feed.merge_step(touched, feed.latest_versions(rows)), batch_id)
        rows.unpersist()

    def run_merge(self, available_now: bool = True):
        """Merge each batch into the months of the table that it touches."""
        return self._run(self._accepted_stream(), self._merge_batch, "merge", available_now)

    # -- refreshed table ---------------------------------------------------------------

    def _fed_months(self) -> dict[str, int]:
        """The months of the merged table that hold feed rows, with their newest batch."""
        return {month: batch for month, batch in self._merged.versions().items() if batch >= 0}

    def refresh(self, config: CleaningConfig = DEFAULT) -> None:
        """Repair outliers among the merged feed rows and publish the months that hold some.

        Repairs start from the merged rates each time, never from repaired ones, so
        a run without new feed rows changes nothing.
        """
        if self._averages.newest() < 0:
            history = self._merged.read(version=0).withColumn("repaired", F.lit(False))
            self._averages.write(feed.refreshed_months(history), -1)
        if not (fed := self._fed_months()):
            return
        first, last, newest = min(fed)[:4], max(fed)[:4], max(fed.values())
        months = self._merged.versions()
        near = [m for m in months if first <= m[:4] <= last]
        others = self._merged.read([m for m in months if m not in near])
        rows = feed.repair_feed_rows(self._merged.read(near), others, int(first), config)
        self._refreshed.write(rows.where(F.date_format("rate_date", "yyyy-MM").isin(list(fed))), newest)
        self._averages.write(feed.refreshed_months(self._refreshed.read(list(fed))), newest)

    def refreshed(self) -> DataFrame:
        """The cleaned table with merged and repaired rates."""
        done = self._refreshed.versions()
        rest = self._merged.read([m for m in self._merged.versions() if m not in done]).withColumn("repaired", F.lit(False))
        return self._refreshed.read().unionByName(rest).drop("received_at")

    def averages(self) -> DataFrame:
        """Monthly means of the refreshed table."""
        return self._averages.read()

    def refreshed_months(self) -> DataFrame:
        """The monthly means that hold feed rows, beside the mean central rate before the feed."""
        fed = list(self._fed_months())
        key = ["source_id", "currency", "rate_year", "month_num"]
        old = self._averages.read(fed, version=0).select(*key, F.col("avg_central_rate").alias("old_avg_central_rate"))
        return self._averages.read(fed).where("feed_rows > 0").join(old, key, "left")


def _months(rows: DataFrame) -> list[str]:
    """The months that rows fall in: at most one value per calendar month."""
    return [row["_ym"] for row in with_month(rows).select("_ym").distinct().collect()]


_REJECT_SCHEMA = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
_LATE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()), T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()), T.StructField("received_at", T.TimestampType()),
        T.StructField("watermark_date", T.DateType()), T.StructField("days_late", T.IntegerType()),
    ]
)
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_received_at", T.TimestampType()), T.StructField("before_last", T.DateType()),
        T.StructField("at_last", T.DateType()),
    ]
)
_ARRIVED = [T.StructField("source_id", T.LongType()), T.StructField("currency", T.StringType()), T.StructField("last_received_at", T.TimestampType())]
_ARRIVAL_SCHEMA = T.StructType([*_ARRIVED, T.StructField("raised", T.BooleanType())])
_ALARM_SCHEMA = T.StructType([*_ARRIVED, T.StructField("alarm_at", T.TimestampType())])
_RESUMED_SCHEMA = T.StructType([*_ARRIVED, T.StructField("resumed_at", T.TimestampType())])
_RATE = T.DecimalType(18, 4)
_AVG = T.DecimalType(38, 6)
_ACCEPTED_SCHEMA = T.StructType([FEED_SCHEMA[c] for c in feed.FEED_COLUMNS])
_LATEST_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()), T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        *[T.StructField(c, _RATE) for c in RATE_COLUMNS],
        T.StructField("received_at", T.TimestampType()), T.StructField("versions", T.LongType()),
    ]
)
_MERGED_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()), T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()), T.StructField("quote_id", T.LongType()),
        T.StructField("rate_year", T.IntegerType()), T.StructField("rate_month", T.StringType()),
        *[T.StructField(c, _RATE) for c in RATE_COLUMNS], T.StructField("origin", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
_TARGET_SCHEMA = T.StructType([T.StructField("rate_year", T.IntegerType()) if f.name == "rate_year" else f for f in QUOTE_SCHEMA])
_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()), T.StructField("currency", T.StringType()),
        T.StructField("rate_year", T.IntegerType()), T.StructField("month_num", T.IntegerType()),
        T.StructField("observations", T.LongType()),
        *[T.StructField(f"avg_{c}", _AVG) for c in RATE_COLUMNS],
    ]
)
_REFRESHED_SCHEMA = T.StructType([*_MERGED_SCHEMA.fields, T.StructField("repaired", T.BooleanType())])
_AVERAGES_SCHEMA = T.StructType(
    [*_MONTHLY_SCHEMA.fields[:5], T.StructField("feed_rows", T.LongType()), T.StructField("repaired_rows", T.LongType()), *_MONTHLY_SCHEMA.fields[5:]]
)


# --- registered queries -------------------------------------------------------------

def feed_quarantine(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Stream the feed through validation and return the quarantined rows with their reasons."""
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "feed_quarantine")
    streams.run_validation()
    return streams.quarantine()


_FEED_CTES = """,
feed_checked AS (
  SELECT f.*, f.currency AS raw_label, s.currency AS std_label,
    CASE WHEN f.currency IS NULL OR f.rate_date IS NULL OR f.buying_rate IS NULL OR f.central_rate IS NULL
              OR f.selling_rate IS NULL THEN 'null_field'
         WHEN f.source_id NOT IN (SELECT source_id FROM rate_sources) THEN 'unknown_source'
         WHEN dayofweek(f.rate_date) = 0 THEN 'sunday'
         WHEN s.currency IS NULL OR s.currency NOT IN (SELECT DISTINCT currency FROM cleaned) THEN 'unknown_currency'
    END AS reason
  FROM rate_feed f
  LEFT JOIN (SELECT DISTINCT currency AS raw, __LABEL__ AS currency
             FROM (SELECT currency, upper(trim(currency, ' ')) AS u FROM rate_feed) z) s ON f.currency = s.raw
),
feed_accepted AS (
  SELECT source_id, std_label AS currency, rate_date, buying_rate, central_rate, selling_rate, received_at
  FROM feed_checked WHERE reason IS NULL
),
feed_latest AS (
  SELECT source_id, rate_date, currency, v.buying_rate, v.central_rate, v.selling_rate, v.received_at, versions
  FROM (SELECT source_id, rate_date, currency,
               max({'received_at': received_at, 'central_rate': central_rate, 'buying_rate': buying_rate,
                    'selling_rate': selling_rate}) AS v,
               count(*) AS versions
        FROM (SELECT DISTINCT * FROM feed_accepted) d GROUP BY source_id, rate_date, currency) g
)"""


def _feed_ctes() -> str:
    from tidyrates.plans.stages import _label_case

    return _FEED_CTES.replace("__LABEL__", _label_case("u"))


FEED_QUARANTINE_SQL = OUTLIER_SQL + _feed_ctes() + """
SELECT source_id, currency, rate_date, buying_rate, central_rate, selling_rate, received_at, reason
FROM feed_checked WHERE reason IS NOT NULL"""


def feed_latest_quotes(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and return the latest version of each (source, day, currency)."""
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "feed_latest_quotes")
    streams.run_validation()
    streams.run_latest()
    return streams.latest()


FEED_LATEST_QUOTES_SQL = OUTLIER_SQL + _feed_ctes() + "\nSELECT * FROM feed_latest"


def late_feed_rows(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and return the rows that arrive behind the event-time watermark."""
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "late_feed_rows")
    streams.run_validation()
    return streams.late()


LATE_FEED_ROWS_SQL = OUTLIER_SQL + _feed_ctes() + """,
per_ts AS (SELECT received_at, max(rate_date) AS m FROM feed_accepted GROUP BY received_at),
wm AS (SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_date
       FROM per_ts)
SELECT a.source_id, a.currency, a.rate_date, a.received_at, w.watermark_date,
       CAST(w.watermark_date - a.rate_date AS INTEGER) AS days_late
FROM feed_accepted a JOIN wm w USING (received_at)
WHERE a.rate_date < w.watermark_date - INTERVAL 10 DAY"""


def merge_feed_into_rates(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the cleaned quotes continuously, one micro-batch at a time.

    The cleaned rows are written once as the merge target; each batch rewrites
    only the months it touches.  With ``out_dir`` the table and the stream's
    progress are kept there, and the next run merges only what has arrived
    since.  Returns the merged table.
    """
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "merge_feed_into_rates")
    streams.write_base(streams.stages.cleaned)
    streams.run_merge()
    return streams.merged()


_MERGED_ROWS_SQL = """
SELECT coalesce(c.source_id, l.source_id) AS source_id, coalesce(c.rate_date, l.rate_date) AS rate_date,
       coalesce(c.currency, l.currency) AS currency, c.quote_id,
       coalesce(c.rate_year, CAST(year(l.rate_date) AS INTEGER)) AS rate_year,
       coalesce(c.rate_month, monthname(l.rate_date)) AS rate_month,
       coalesce(l.buying_rate, c.buying_rate) AS buying_rate, coalesce(l.central_rate, c.central_rate) AS central_rate,
       coalesce(l.selling_rate, c.selling_rate) AS selling_rate,
       CASE WHEN l.source_id IS NOT NULL AND c.source_id IS NOT NULL THEN 'feed_update'
            WHEN l.source_id IS NOT NULL THEN 'feed_new' ELSE 'history' END AS origin
FROM cleaned c FULL OUTER JOIN feed_latest l USING (source_id, rate_date, currency)"""
MERGE_FEED_INTO_RATES_SQL = OUTLIER_SQL + _feed_ctes() + _MERGED_ROWS_SQL


def refresh_rate_table(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Bring the cleaned table up to date from the feed, and republish the monthly means that change.

    Merges the feed, repairs outliers among the feed's quotes and writes the months
    that hold some, quotes and means; all others stay.  With ``out_dir`` the tables
    are kept there and the next run continues from them.  Returns the means of the
    touched months per series, with the mean central rate before the feed.
    """
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "refresh_rate_table")
    streams.write_base(streams.stages.cleaned)
    streams.run_merge()
    streams.refresh(config)
    return streams.refreshed_months()


# The outlier rules over the merged rows: the steps from fences to neighbours, under names of their own.
_MERGED_OUTLIERS_SQL = re.sub(
    r"\b(prepared|fence_groups|quartiles|fences|marked|flagged|neighbours)\b", r"merged_\1",
    OUTLIER_SQL.removeprefix(STAGES_SQL).split(",\ncleaned AS")[0],
)
REFRESH_RATE_TABLE_SQL = OUTLIER_SQL + _feed_ctes() + f""",
merged_prepared AS ({_MERGED_ROWS_SQL}){_MERGED_OUTLIERS_SQL},
refreshed AS (
  SELECT * REPLACE (CASE WHEN repaired THEN CAST(round(mb, 4) AS DECIMAL(18,4)) ELSE buying_rate END AS buying_rate,
                    CASE WHEN repaired THEN CAST(round(mc, 4) AS DECIMAL(18,4)) ELSE central_rate END AS central_rate,
                    CASE WHEN repaired THEN CAST(round(ms, 4) AS DECIMAL(18,4)) ELSE selling_rate END AS selling_rate)
  FROM (SELECT *, is_outlier AND origin <> 'history' AS repaired FROM merged_neighbours) n
),
refreshed_months AS (
  SELECT source_id, currency, CAST(year(rate_date) AS INTEGER) AS rate_year, CAST(month(rate_date) AS INTEGER) AS month_num,
         count(*) AS observations, count(*) FILTER (WHERE origin <> 'history') AS feed_rows,
         count(*) FILTER (WHERE repaired) AS repaired_rows,
         {", ".join(f"{_trunc_mean_sql(c)} AS avg_{c}" for c in RATE_COLUMNS)}
  FROM refreshed GROUP BY source_id, currency, year(rate_date), month(rate_date)
)
SELECT r.*, m.avg_central_rate AS old_avg_central_rate
FROM refreshed_months r LEFT JOIN monthly m USING (source_id, currency, rate_year, month_num) WHERE r.feed_rows > 0"""


def feed_silence_alarms(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Series that stopped arriving in the feed for over a week, each silence once, with the arrival that ended it."""
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "feed_silence_alarms")
    streams.run_silences()
    return streams.alarms()


FEED_SILENCE_ALARMS_SQL = OUTLIER_SQL + _feed_ctes() + """,
arrivals AS (SELECT DISTINCT source_id, currency, received_at FROM feed_accepted),
gaps AS (SELECT *, lead(received_at) OVER (PARTITION BY source_id, currency ORDER BY received_at) AS resumed_at, max(received_at) OVER () AS newest FROM arrivals)
SELECT source_id, currency, received_at AS last_received_at, received_at + INTERVAL 168 HOUR AS alarm_at, resumed_at
FROM gaps WHERE coalesce(resumed_at, newest) > received_at + INTERVAL 168 HOUR"""


def append_new_quotes(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Append to the cleaned table the latest feed versions of keys it lacks; returns the appended rows.

    With ``out_dir``, the target is its ``cleaned_quotes`` table, kept by month: the first
    complete run writes it, and a repeated run finds nothing new and returns no rows.  Without
    it, each run has a target of its own.
    """
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "append_new_quotes")
    streams.run_latest()
    latest = streams.latest()
    target = MonthTable(spark, f"{(out_dir or streams.folder).rstrip('/')}/cleaned_quotes", _TARGET_SCHEMA)
    if target.newest() < 0:
        target.write(streams.stages.cleaned, 0)
    added = materialize(spark, feed.new_keys(target.read(streams.latest_months()), latest), f"{run_dir(spark, 'appended', out_dir)}/rows")
    rows = added.select(
        "source_id", "rate_date", "currency", F.lit(None).cast("bigint").alias("quote_id"),
        F.year("rate_date").alias("rate_year"), F.date_format("rate_date", "MMMM").alias("rate_month"),
        *RATE_COLUMNS, F.lit(None).cast("timestamp").alias("captured_at"),
    )
    if months := _months(rows):
        target.write(target.read(months).unionByName(rows), max(target.versions().values(), default=0) + 1)
    return added


APPEND_NEW_QUOTES_SQL = OUTLIER_SQL + _feed_ctes() + """
SELECT l.source_id, l.rate_date, l.currency, l.buying_rate, l.central_rate, l.selling_rate, l.received_at
FROM feed_latest l ANTI JOIN cleaned c USING (source_id, rate_date, currency)"""


def rate_version_history(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Every version of each quote from extract and feed, with the span in which it was the known one; written as a table."""
    stages = QuoteStages.from_folder(spark, data_dir, config)
    checked = feed.with_reject_reason(read_table(spark, data_dir, "rate_feed"), read_table(spark, data_dir, "rate_sources"),
                                      stages.currencies)
    columns = [*QUOTE_KEY, *RATE_COLUMNS]
    history = stages.labelled.filter("captured_at is not null").select(*columns, F.col("captured_at").alias("known_since"))
    rows = history.unionByName(feed.accepted(checked).select(*columns, F.col("received_at").alias("known_since")))
    return materialize(spark, comparison.version_history(rows), f"{run_dir(spark, 'rate_version_history', out_dir)}/versions")


RATE_VERSION_HISTORY_SQL = OUTLIER_SQL + _feed_ctes() + """,
known AS (
  SELECT source_id, rate_date, currency, t, max({'c': central_rate, 'b': buying_rate, 's': selling_rate}) AS r
  FROM (SELECT source_id, rate_date, currency, buying_rate, central_rate, selling_rate, captured_at AS t FROM labelled
        WHERE captured_at IS NOT NULL
        UNION ALL SELECT source_id, rate_date, currency, buying_rate, central_rate, selling_rate, received_at FROM feed_accepted) a
  GROUP BY ALL
),
changed AS (SELECT * FROM known QUALIFY r IS DISTINCT FROM lag(r) OVER (PARTITION BY source_id, rate_date, currency ORDER BY t))
SELECT source_id, rate_date, currency, CAST(row_number() OVER w AS INTEGER) AS version, r.b AS buying_rate, r.c AS central_rate,
       r.s AS selling_rate, t AS valid_from, lead(t) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY source_id, rate_date, currency ORDER BY t)"""


def monthly_average_revisions(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Each monthly mean as it was known when the month ended, beside today's, from all versions of the quotes."""
    return comparison.mean_revisions(rate_version_history(spark, data_dir, config, out_dir))


def _known_mean_sql(when: str) -> str:
    return _trunc_mean_sql(f"CASE WHEN {when} THEN central_rate END")


_VERSION_CTES, _VERSIONS = RATE_VERSION_HISTORY_SQL.rsplit("\nSELECT source_id, rate_date, currency, CAST(row_number()", 1)
MONTHLY_AVERAGE_REVISIONS_SQL = _VERSION_CTES + f""",
versions AS (SELECT source_id, rate_date, currency, CAST(row_number(){_VERSIONS}),
dated_versions AS (
  SELECT *, valid_from < month_end AND coalesce(valid_to >= month_end, true) AS first_known, valid_to IS NULL AS latest_known
  FROM (SELECT *, CAST(date_trunc('month', rate_date) + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS month_end FROM versions) v
),
month_means AS (
  SELECT source_id, currency, CAST(year(rate_date) AS INTEGER) AS rate_year, CAST(month(rate_date) AS INTEGER) AS month_num,
         count(*) FILTER (WHERE first_known) AS first_days, {_known_mean_sql("first_known")} AS first_avg_central_rate,
         count(*) FILTER (WHERE latest_known) AS latest_days, {_known_mean_sql("latest_known")} AS latest_avg_central_rate
  FROM dated_versions GROUP BY ALL
)
SELECT *, CASE WHEN first_avg_central_rate <> 0 THEN CAST(latest_avg_central_rate AS DOUBLE) / CAST(first_avg_central_rate AS DOUBLE) - 1 END AS revision
FROM month_means"""


def feed_restatements(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Cleaned quotes that the streamed feed restates with different rates."""
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "feed_restatements")
    streams.run_latest()
    return feed.restatements(streams.stages.cleaned, streams.latest())


FEED_RESTATEMENTS_SQL = OUTLIER_SQL + _feed_ctes() + """
SELECT source_id, rate_date, currency, c.quote_id,
       c.buying_rate AS old_buying_rate, c.central_rate AS old_central_rate, c.selling_rate AS old_selling_rate,
       l.buying_rate AS new_buying_rate, l.central_rate AS new_central_rate, l.selling_rate AS new_selling_rate,
       CAST(l.central_rate AS DOUBLE) / CAST(c.central_rate AS DOUBLE) - 1 AS central_change
FROM cleaned c JOIN feed_latest l USING (source_id, rate_date, currency)
WHERE c.buying_rate <> l.buying_rate OR c.central_rate <> l.central_rate OR c.selling_rate <> l.selling_rate"""


def feed_monthly_average(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Monthly mean rates per series maintained by the feed stream."""
    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "feed_monthly_average")
    streams.run_latest()
    return streams.monthly()


FEED_MONTHLY_AVERAGE_SQL = OUTLIER_SQL + _feed_ctes() + """
SELECT source_id, currency, CAST(year(rate_date) AS INTEGER) AS rate_year, CAST(month(rate_date) AS INTEGER) AS month_num,
       count(*) AS observations,
       """ + ",\n       ".join(
    f"CAST(CAST(CAST(sum({c}) * 10000 AS HUGEINT) * 100 // count({c}) AS DECIMAL(30,0)) "
    f"* CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_{c}"
    for c in RATE_COLUMNS
) + "\nFROM feed_latest GROUP BY ALL"


def feed_outlier_screen(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Screen the streamed latest feed versions against the history's series-year fences.

    Marks each feed quote that lies outside the fences of its series and year
    (computed from the prepared history) while its three rates disagree, so
    it can be held back before the merge.  In a year that the history lacks, the
    latest year before it counts, so screening goes on in January.
    """
    from tidyrates.operators import outliers

    streams = FeedStreams.for_folder(spark, data_dir, config, out_dir, "feed_outlier_screen")
    streams.run_latest()
    fences = outliers.quartile_fences(streams.stages.prepared, RATE_COLUMNS, ("source_id", "currency", "rate_year"), config.fence_k)
    return feed.screen_against_fences(streams.latest(), fences)


FEED_OUTLIER_SCREEN_SQL = OUTLIER_SQL + _feed_ctes() + """
SELECT l.source_id, l.rate_date, l.currency, l.buying_rate, l.central_rate, l.selling_rate, l.received_at,
       f.blo IS NOT NULL AS screened,
       CAST(floor(abs(3 * l.buying_rate - (l.buying_rate + l.central_rate + l.selling_rate)) / 3)
          + floor(abs(3 * l.central_rate - (l.buying_rate + l.central_rate + l.selling_rate)) / 3)
          + floor(abs(3 * l.selling_rate - (l.buying_rate + l.central_rate + l.selling_rate)) / 3) AS BIGINT) AS spread,
       list_filter([CASE WHEN l.buying_rate < f.blo OR l.buying_rate > f.bhi THEN 'buying_rate' END,
                    CASE WHEN l.central_rate < f.clo OR l.central_rate > f.chi THEN 'central_rate' END,
                    CASE WHEN l.selling_rate < f.slo OR l.selling_rate > f.shi THEN 'selling_rate' END],
                   lambda x: x IS NOT NULL) AS flagged_columns
FROM feed_latest l ASOF LEFT JOIN fences f
  ON l.source_id = f.source_id AND l.currency = f.currency AND year(l.rate_date) >= f.rate_year"""
FEED_OUTLIER_SCREEN_SQL = (
    "SELECT *, screened AND spread > 0 AND len(flagged_columns) > 0 AS suspect FROM ("
    + FEED_OUTLIER_SCREEN_SQL
    + ") screened_rows"
)
