"""Writers: work tables, tab-separated exports and the job's work folder.

Jobs write their tables under a folder on shared storage.  By default that is
the folder the cluster names in ``spark.checkpoint.dir``; a job can be given
another one.  Each run takes a fresh sub-folder, so nothing is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidyrates.sources.extract import FLAT_FILE

FILE_RECORDS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, or pass out_dir explicitly"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``, under ``out_dir`` or the shared folder."""
    base = (out_dir or f"{shared_dir(spark)}/tidyrates").rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "error", **options) -> str:
    """Write ``df`` as Parquet (optionally partitioned, or with writer options) and return the path."""
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other trouble with the storage is an error."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end."""
    return table_exists(spark, f"{path}/_SUCCESS")


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by=None, **options) -> DataFrame:
    """Write ``df`` and return a scan of what was written, cutting the lineage."""
    write_table(df, path, partition_by, **options)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def export_tsv(df: DataFrame, path: str) -> str:
    """Export as tab-separated text with a header row; null is written as ``NULL``."""
    (
        df.write.mode("error")
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "NULL")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_flat_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text from which every value can be read back exactly.

    One task reads a whole file, so no file gets more than ``FILE_RECORDS`` records.
    """
    df.write.options(**FLAT_FILE, maxRecordsPerFile=FILE_RECORDS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back an export written by :func:`export_tsv`."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "NULL")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
