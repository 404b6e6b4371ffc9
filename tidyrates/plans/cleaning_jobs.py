"""Jobs of the cleaning flow: load, each cleaning stage, the full job, audit and rejects.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables,
plus keyword settings.  Jobs that write tables put them in a fresh folder
under ``out_dir`` or, by default, under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.config import QUOTE_COLUMNS, RATE_COLUMNS, SERIES, CleaningConfig
from tidyrates.operators import cleaning, outliers
from tidyrates.operators.tables import assign_ids
from tidyrates.plans.stages import OUTLIER_SQL, STAGES_SQL, QuoteStages
from tidyrates.sources.conform import Field, read_conformed
from tidyrates.sources.extract import QUOTE_SCHEMA
from tidyrates.sources.extract import column_metadata as schema_rows
from tidyrates.sources.extract import loaded_rows, read_flat_file, table_path
from tidyrates.sources.extract import null_rows as extract_null_rows
from tidyrates.sources.sinks import materialize, run_dir, write_table

DEFAULT = CleaningConfig()
SMALL = {"compression": "zstd"}  # for tables as large as the extract
_COLS = ", ".join(QUOTE_COLUMNS)


def _stages(spark: SparkSession, data_dir: str, config: CleaningConfig) -> QuoteStages:
    return QuoteStages.from_folder(spark, data_dir, config)


def _written_stages(spark: SparkSession, data_dir: str, config: CleaningConfig, folder: str) -> QuoteStages:
    """Stages whose keyed rows are written once, for jobs that read several later stages."""
    st = _stages(spark, data_dir, config)
    return st.pin("keyed", materialize(spark, st.keyed, f"{folder}/keyed", **SMALL))


# --- load -------------------------------------------------------------------

def load_rate_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the extract with its declared types, quarantine rows missing a required field
    (naming the fields), write the rest as the working table and return it."""
    st = _stages(spark, data_dir, DEFAULT)
    folder = run_dir(spark, "load_rate_extract", out_dir)
    write_table(st.quarantined, f"{folder}/quarantine")
    return materialize(spark, st.loaded, f"{folder}/working")


LOAD_RATE_EXTRACT_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM loaded"


def import_flat_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Import a tab-separated extract as ``rate_quotes.parquet`` and return its rows.

    Records with a value that does not fit its column's type go to
    ``misfits`` with their original text, records missing a required field to
    ``quarantine``.  The output folder can then be cleaned like any data folder.
    """
    folder = run_dir(spark, "import_flat_file", out_dir)
    records = materialize(spark, read_flat_file(spark, path), f"{folder}/records")
    write_table(records.filter("record is not null").select("record"), f"{folder}/misfits")
    fitting = records.filter("record is null").drop("record")
    write_table(extract_null_rows(fitting), f"{folder}/quarantine")
    return materialize(spark, loaded_rows(fitting), table_path(folder, "rate_quotes"))


def conform_schema(spark: SparkSession, path: str, mapping: list[Field], out_dir: str | None = None) -> DataFrame:
    """Import a delimited extract with column names of its own, by a mapping to the declared columns.

    Writes ``rate_quotes.parquet``, which the cleaning job can read (columns without a mapping
    are null), and ``misfits`` with the text of every other record and why it was set aside.
    Returns the mapped columns with an ``id`` in the order of ``quote_id``.
    """
    folder = run_dir(spark, "conform_schema", out_dir)
    records = materialize(spark, read_conformed(spark, path, mapping), f"{folder}/records")
    write_table(records.where("reason is not null").select("record", "reason"), f"{folder}/misfits")
    mapped = {field.column: F.col(field.column) for field in mapping}
    columns = [mapped.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in QUOTE_SCHEMA]
    working = materialize(spark, records.where("reason is null").select(*columns), table_path(folder, "rate_quotes"))
    return assign_ids(working, "quote_id").select("id", *[c for c in QUOTE_COLUMNS if c in mapped])


def column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract's columns as stored: position, name, type and nullability."""
    return schema_rows(spark, spark.read.parquet(table_path(data_dir, "rate_quotes")))


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows missing a required field, with the names of the missing fields."""
    return _stages(spark, data_dir, DEFAULT).quarantined


NULL_ROWS_SQL = f"""
SELECT {_COLS}, list_filter([
  CASE WHEN rate_date IS NULL THEN 'rate_date' END, CASE WHEN currency IS NULL THEN 'currency' END,
  CASE WHEN rate_year IS NULL THEN 'rate_year' END, CASE WHEN rate_month IS NULL THEN 'rate_month' END,
  CASE WHEN buying_rate IS NULL THEN 'buying_rate' END, CASE WHEN central_rate IS NULL THEN 'central_rate' END,
  CASE WHEN selling_rate IS NULL THEN 'selling_rate' END], lambda x: x IS NOT NULL) AS null_fields
FROM rate_quotes
WHERE rate_date IS NULL OR currency IS NULL OR rate_year IS NULL OR rate_month IS NULL
   OR buying_rate IS NULL OR central_rate IS NULL OR selling_rate IS NULL
"""


# --- cleaning stages ----------------------------------------------------------

def standardize_currency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded quote's raw label beside its standard label."""
    loaded = _stages(spark, data_dir, DEFAULT).loaded
    return cleaning.standardize_labels(loaded, raw_col="raw_currency").select(
        "quote_id", "raw_currency", "currency"
    )


STANDARDIZE_CURRENCY_LABELS_SQL = (
    STAGES_SQL.replace("FROM dated) s", "FROM loaded) s")
    + "\nSELECT quote_id, raw_currency, currency FROM standardized"
)


def drop_invalid_dates(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Loaded quotes that are neither on a dropped weekday nor after the extraction day."""
    return _stages(spark, data_dir, config).dated


DROP_INVALID_DATES_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM dated"


def drop_rare_labels(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Dated quotes with standard labels, without labels under the minimum share."""
    return _stages(spark, data_dir, config).labelled


DROP_RARE_LABELS_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM labelled"


def deduplicate_quotes(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """One quote per source, day and standard label: the lowest quote_id."""
    return _stages(spark, data_dir, config).unique


DEDUPLICATE_QUOTES_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM uniq"


def repair_calendar_fields(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Unique quotes with year and month name rewritten from the date where they disagree."""
    return _stages(spark, data_dir, config).repaired


REPAIR_CALENDAR_FIELDS_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM repaired"


def drop_sparse_years(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Repaired quotes without calendar years under the minimum share."""
    return _stages(spark, data_dir, config).prepared


DROP_SPARSE_YEARS_SQL = STAGES_SQL + f"\nSELECT {_COLS} FROM prepared"


# --- the whole job ------------------------------------------------------------

def run_cleaning(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> dict:
    """Run the cleaning job and write its tables; returns their paths.

    Writes ``quarantine`` (rows missing a required field), ``cleaned``
    (partitioned by ``rate_year``), ``rejects`` (every dropped row with its
    reason) and ``audit`` (row count after each stage).  The prepared rows
    with their outlier flags are written once and the cleaned table and the
    audit's repair count are read from them, so the pipeline is not rerun.
    """
    folder = run_dir(spark, "clean_rates", out_dir)
    st = _written_stages(spark, data_dir, config, folder)
    write_table(st.quarantined, f"{folder}/quarantine")
    passed = write_repaired(spark, st, folder)
    write_table(reject_rows(st), f"{folder}/rejects")
    audit = audit_rows(st, passed, spark.read.parquet(f"{folder}/rejects"))
    write_table(audit.coalesce(1), f"{folder}/audit")
    return {k: f"{folder}/{k}" for k in ("quarantine", "cleaned", "rejects", "audit", "outlier_pass", "keyed")}


def write_repaired(spark: SparkSession, st: QuoteStages, folder: str) -> DataFrame:
    """Write the prepared rows with repaired outliers as ``cleaned``; returns them with their flags, and old rates where repaired."""
    old = {f"old_{c}": F.when(F.col("is_outlier"), F.col(f"old_{c}")) for c in RATE_COLUMNS}
    passed = materialize(spark, st.outlier_pass.withColumns(old), f"{folder}/outlier_pass", **SMALL)
    cleaned = passed.select(*QUOTE_COLUMNS)
    write_table(cleaned.hint("rebalance", "rate_year"), f"{folder}/cleaned", partition_by="rate_year", **SMALL)
    return passed


def clean_rates(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """The cleaned quote table: run the whole job, write its tables, read the cleaned one back."""
    paths = run_cleaning(spark, data_dir, config, out_dir)
    schema = _stages(spark, data_dir, config).cleaned.schema
    return spark.read.schema(schema).parquet(paths["cleaned"]).select(*QUOTE_COLUMNS)


CLEAN_RATES_SQL = OUTLIER_SQL + f"\nSELECT {_COLS} FROM cleaned"


# --- audit and rejects -----------------------------------------------------------

def reject_rows(st: QuoteStages) -> DataFrame:
    """Every extract row the cleaning job drops, with the first stage that drops it."""
    d = F.col("rate_date")
    base = ["quote_id", "source_id", "rate_date"]
    null_field = st.quarantined.select(
        *base, F.lit(None).cast("string").alias("currency"), F.lit("null_field").alias("reason")
    )
    weekday_dropped = F.dayofweek(d).isin(list(st.config.dropped_weekdays))
    loaded_std = cleaning.standardize_labels(st.loaded)
    bad_dates = loaded_std.filter(weekday_dropped | (d > F.lit(st.config.as_of))).select(
        *base,
        "currency",
        F.when(weekday_dropped, F.lit("sunday")).otherwise(F.lit("future")).alias("reason"),
    )
    rare = st.rare.select(*base, "currency", F.lit("rare_label").alias("reason"))
    dups = st.duplicates.select(*base, "currency", F.lit("duplicate").alias("reason"), "kept_quote_id")
    sparse = st.sparse.select(*base, "currency", F.lit("sparse_year").alias("reason"))
    no_kept = F.lit(None).cast("bigint").alias("kept_quote_id")
    parts = [null_field.select("*", no_kept), bad_dates.select("*", no_kept), rare.select("*", no_kept), dups,
             sparse.select("*", no_kept)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("quote_id", "source_id", "rate_date", "currency", "reason", "kept_quote_id")


def cleaning_rejects(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Every dropped extract row with its reason, written as a quarantine table."""
    folder = run_dir(spark, "cleaning_rejects", out_dir)
    rejects = reject_rows(_written_stages(spark, data_dir, config, folder))
    return materialize(spark, rejects, f"{folder}/rejects")


CLEANING_REJECTS_SQL = OUTLIER_SQL + """
SELECT quote_id, source_id, rate_date, NULL::VARCHAR AS currency, 'null_field' AS reason, NULL::BIGINT AS kept_quote_id
FROM rate_quotes WHERE quote_id NOT IN (SELECT quote_id FROM loaded)
UNION ALL
SELECT quote_id, source_id, rate_date, currency,
       CASE WHEN dayofweek(rate_date) = 0 THEN 'sunday' ELSE 'future' END, NULL
FROM loaded_std WHERE dayofweek(rate_date) = 0 OR rate_date > DATE '2024-07-12'
UNION ALL
SELECT quote_id, source_id, rate_date, currency, 'rare_label', NULL
FROM standardized WHERE quote_id NOT IN (SELECT quote_id FROM labelled)
UNION ALL
SELECT l.quote_id, l.source_id, l.rate_date, l.currency, 'duplicate', u.quote_id
FROM labelled l JOIN uniq u USING (source_id, rate_date, currency) WHERE l.quote_id <> u.quote_id
UNION ALL
SELECT quote_id, source_id, rate_date, currency, 'sparse_year', NULL
FROM repaired WHERE quote_id NOT IN (SELECT quote_id FROM prepared)"""


def audit_rows(st: QuoteStages, outlier_pass: DataFrame | None = None, rejects: DataFrame | None = None) -> DataFrame:
    """Row count after each stage and the rows each repair stage changed (eight rows).

    Built from four one-row aggregates: the extract count, the rejects by
    reason, the calendar repairs among unique rows and the repaired outliers.
    """
    passed = outlier_pass if outlier_pass is not None else st.outlier_pass
    rejects = rejects if rejects is not None else reject_rows(st)
    reasons = ["null_field", "sunday", "future", "rare_label", "duplicate", "sparse_year"]
    raw = st.raw.agg(F.count(F.lit(1)).alias("raw"))
    by_reason = rejects.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    calendar = st.unique.agg(F.count_if(cleaning.inconsistent_calendar()).alias("calendar_changed"))
    repairs = passed.agg(F.count_if(F.col("is_outlier")).alias("outliers_changed"))
    one = raw.crossJoin(by_reason).crossJoin(calendar).crossJoin(repairs)
    loaded = F.col("raw") - F.col("null_field")
    dated = loaded - F.col("sunday") - F.col("future")
    labelled = dated - F.col("rare_label")
    unique = labelled - F.col("duplicate")
    prepared = unique - F.col("sparse_year")
    stages = [
        ("raw", F.col("raw"), F.lit(0)),
        ("loaded", loaded, F.lit(0)),
        ("dated", dated, F.lit(0)),
        ("labelled", labelled, F.lit(0)),
        ("unique", unique, F.lit(0)),
        ("repaired", unique, F.col("calendar_changed")),
        ("prepared", prepared, F.lit(0)),
        ("cleaned", prepared, F.col("outliers_changed")),
    ]
    structs = [
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(name).alias("stage"),
            rows.cast("bigint").alias("rows"),
            changed.cast("bigint").alias("changed"),
        )
        for i, (name, rows, changed) in enumerate(stages)
    ]
    return one.select(F.inline(F.array(*structs)))


def cleaning_audit(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Rows after each cleaning stage and how many rows each repair stage changed."""
    return audit_rows(_written_stages(spark, data_dir, config, run_dir(spark, "cleaning_audit")))


CLEANING_AUDIT_SQL = OUTLIER_SQL + """
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM rate_quotes), 0),
  (2, 'loaded', (SELECT count(*) FROM loaded), 0),
  (3, 'dated', (SELECT count(*) FROM dated), 0),
  (4, 'labelled', (SELECT count(*) FROM labelled), 0),
  (5, 'unique', (SELECT count(*) FROM uniq), 0),
  (6, 'repaired', (SELECT count(*) FROM repaired),
      (SELECT count(*) FROM uniq WHERE rate_year <> year(rate_date) OR upper(rate_month) <> upper(monthname(rate_date)))),
  (7, 'prepared', (SELECT count(*) FROM prepared), 0),
  (8, 'cleaned', (SELECT count(*) FROM cleaned), (SELECT count(*) FROM flagged WHERE is_outlier))
) AS t(step_no, stage, "rows", changed)"""


# --- outliers -------------------------------------------------------------------

def detect_outliers(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Prepared quotes outside their series-year fences whose three rates disagree."""
    return _stages(spark, data_dir, config).flagged.select(
        "quote_id", "source_id", "currency", "rate_date", "rate_year", *RATE_COLUMNS, "spread", "flagged_columns"
    )


DETECT_OUTLIERS_SQL = OUTLIER_SQL + """
SELECT quote_id, source_id, currency, rate_date, rate_year, buying_rate, central_rate, selling_rate,
       spread, flagged_columns
FROM flagged WHERE is_outlier"""


def repair_outliers(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned table with flagged quotes repaired; returns those quotes' rates before and after."""
    passed = write_repaired(spark, _stages(spark, data_dir, config), run_dir(spark, "repair_outliers", out_dir))
    return passed.filter(F.col("is_outlier")).select(
        "quote_id", "source_id", "currency", "rate_date",
        *[f"old_{c}" for c in RATE_COLUMNS], *RATE_COLUMNS,
    )


REPAIR_OUTLIERS_SQL = OUTLIER_SQL + """
SELECT n.quote_id, n.source_id, n.currency, n.rate_date,
       n.buying_rate AS old_buying_rate, n.central_rate AS old_central_rate, n.selling_rate AS old_selling_rate,
       c.buying_rate, c.central_rate, c.selling_rate
FROM neighbours n JOIN cleaned c USING (quote_id) WHERE n.is_outlier"""


def iterative_outlier_repair(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Repeat detection and repair until a round flags nothing (at most ``max_repair_rounds``).

    Each round reads the values at its start and is written to the shared folder, so the
    plan does not grow with the rounds.  A series-year in which a round flags nothing keeps
    its values and so its fences: it is settled, and later rounds take only the others.
    """
    folder = run_dir(spark, "iterative_outlier_repair")
    columns = ["quote_id", *SERIES, "rate_date", "rate_year", *RATE_COLUMNS, "repairs"]
    current = _stages(spark, data_dir, config).prepared.withColumns({"repairs": F.lit(0), "settled": F.lit(False)}).select(*columns, "settled")
    settled, rounds = [], 0
    while rounds < config.max_repair_rounds:
        rounds += 1
        step = materialize(spark, outliers.repair_unsettled(outliers.by_series(current), config), f"{folder}/round-{rounds}")
        settled.append(step.where("not settled and not unsettled").select(*columns))
        current = step.where("unsettled or beside").select(*columns, (~F.col("unsettled")).alias("settled"))
        if current.isEmpty():
            break
    rows = reduce(DataFrame.unionByName, settled, current.where("not settled").select(*columns))
    return rows.select("quote_id", *RATE_COLUMNS, "repairs", F.lit(rounds).alias("rounds"))


# --- per-series scorecard ------------------------------------------------------------

def series_quality_scorecard(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Per series among loaded rows: what each cleaning stage found and removed."""
    st = _written_stages(spark, data_dir, config, run_dir(spark, "series_quality_scorecard"))
    series = ["source_id", "currency"]
    d = F.col("rate_date")
    loaded = cleaning.standardize_labels(st.loaded)
    dropped_day = F.dayofweek(d).isin(list(config.dropped_weekdays)) | (d > F.lit(config.as_of))
    base = loaded.groupBy(*series).agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if(~dropped_day).alias("dated_rows")
    )
    kept = st.kept_labels.select("currency", F.lit(False).alias("rare"))
    dups = st.duplicates.groupBy(*series).agg(F.count(F.lit(1)).alias("duplicate_rows"))
    cal = st.unique.groupBy(*series).agg(F.count_if(cleaning.inconsistent_calendar()).alias("calendar_repairs"))
    sparse = st.sparse.groupBy(*series).agg(F.count(F.lit(1)).alias("sparse_year_rows"))
    passed = st.outlier_pass.groupBy(*series).agg(
        F.count_if(F.col("is_outlier")).alias("outliers_repaired"), F.count(F.lit(1)).alias("cleaned_rows")
    )
    out = base.join(kept, "currency", "left")  # labels missing from the kept set are rare
    for part in (dups, cal, sparse, passed):
        out = out.join(part, series, "left")
    zero = F.lit(0).cast("bigint")
    counts = ["duplicate_rows", "calendar_repairs", "sparse_year_rows", "outliers_repaired", "cleaned_rows"]
    return out.select(
        *series, "loaded_rows", "dated_rows", F.coalesce("rare", F.lit(True)).alias("rare"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts],
    )


SERIES_QUALITY_SCORECARD_SQL = OUTLIER_SQL + """,
base AS (SELECT source_id, currency, count(*) AS loaded_rows,
                count(*) FILTER (WHERE dayofweek(rate_date) <> 0 AND rate_date <= DATE '2024-07-12') AS dated_rows
         FROM loaded_std GROUP BY ALL),
kept AS (SELECT DISTINCT currency FROM labelled),
dups AS (SELECT l.source_id, l.currency, count(*) AS n FROM labelled l JOIN uniq u USING (source_id, rate_date, currency)
         WHERE l.quote_id <> u.quote_id GROUP BY ALL),
cal AS (SELECT source_id, currency, count(*) AS n FROM uniq
        WHERE rate_year <> year(rate_date) OR upper(rate_month) <> upper(monthname(rate_date)) GROUP BY ALL),
sparse AS (SELECT source_id, currency, count(*) AS n FROM repaired WHERE quote_id NOT IN (SELECT quote_id FROM prepared) GROUP BY ALL),
outl AS (SELECT source_id, currency, count(*) FILTER (WHERE is_outlier) AS o, count(*) AS c FROM flagged GROUP BY ALL)
SELECT b.source_id, b.currency, b.loaded_rows, b.dated_rows, (b.currency NOT IN (SELECT currency FROM kept)) AS rare,
       coalesce(dups.n, 0) AS duplicate_rows, coalesce(cal.n, 0) AS calendar_repairs,
       coalesce(sparse.n, 0) AS sparse_year_rows, coalesce(outl.o, 0) AS outliers_repaired,
       coalesce(outl.c, 0) AS cleaned_rows
FROM base b LEFT JOIN dups USING (source_id, currency) LEFT JOIN cal USING (source_id, currency)
LEFT JOIN sparse USING (source_id, currency) LEFT JOIN outl USING (source_id, currency)"""
