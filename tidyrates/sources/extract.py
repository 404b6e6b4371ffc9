"""The raw quote extract and the other input tables.

Tables are Parquet files named after the table inside one data folder, such as
``<folder>/rate_quotes.parquet``.  Reads declare their schema, so a stored
column of another type fails the read instead of being coerced silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyrates.config import QUOTE_COLUMNS, REQUIRED_FIELDS

RATE = T.DecimalType(18, 4)

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate_year", T.ShortType()),
        T.StructField("rate_month", T.StringType()),
        T.StructField("buying_rate", RATE),
        T.StructField("central_rate", RATE),
        T.StructField("selling_rate", RATE),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("buying_rate", RATE),
        T.StructField("central_rate", RATE),
        T.StructField("selling_rate", RATE),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("local_unit", T.StringType()),
        T.StructField("page_url", T.StringType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

PANEL_QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("panel_quote_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("central_rate", RATE),
    ]
)

PANEL_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("local_unit", T.StringType()),
    ]
)

SCHEMAS = {
    "rate_quotes": QUOTE_SCHEMA,
    "rate_feed": FEED_SCHEMA,
    "rate_sources": SOURCE_SCHEMA,
    "quote_reviews": REVIEW_SCHEMA,
    "panel_quotes": PANEL_QUOTE_SCHEMA,
    "panel_sources": PANEL_SOURCE_SCHEMA,
}


# Quoted empty text is blank, an unquoted empty value is null; outer spaces belong to the value.
FLAT_FILE = {
    "sep": "\t", "header": True, "multiLine": True, "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; another stored type or a missing column is an error."""
    stored = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return stored
    types = {field.name: field.dataType for field in stored.schema}
    wrong = [f"{f.name}: {types[f.name].simpleString() if f.name in types else 'missing'}, not {f.dataType.simpleString()}" for f in schema if types.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"{name} is not stored as declared: {'; '.join(wrong)}")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw quote extract, all rows, with the declared column types."""
    return read_table(spark, data_dir, "rate_quotes").select(*QUOTE_COLUMNS)


def null_field_names(fields=REQUIRED_FIELDS) -> Column:
    """Array of the names of the null fields among ``fields``, in that order."""
    return F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    )


def any_null(fields=REQUIRED_FIELDS) -> Column:
    cond = F.col(fields[0]).isNull()
    for f in fields[1:]:
        cond = cond | F.col(f).isNull()
    return cond


def loaded_rows(extract: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Rows carrying every required field; nothing else is changed."""
    keep = F.col(fields[0]).isNotNull()
    for f in fields[1:]:
        keep = keep & F.col(f).isNotNull()
    return extract.filter(keep)


def null_rows(extract: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Rows missing a required field, with ``null_fields`` naming the missing ones."""
    return extract.filter(any_null(fields)).withColumn("null_fields", null_field_names(fields))


def column_metadata(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, name, type and nullability.

    Built from the schema alone; no data is read.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def read_flat_file(spark: SparkSession, path: str, schema=QUOTE_SCHEMA) -> DataFrame:
    """Records of a tab-separated extract written like :func:`tidyrates.sources.sinks.write_flat_file`.

    ``record`` is the original text of a record with a value that does not fit
    its declared type, else null.  The header must name the declared columns.
    Values may hold line breaks, so one task reads a whole file: deliver a
    large extract as many files.
    """
    # A null marker other than empty text keeps blank values apart from missing ones.
    return (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("record", T.StringType())]))
        .options(**FLAT_FILE, nullValue="\0", enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord="record")
        .csv(path)
    )
