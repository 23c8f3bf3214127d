"""Access to the stored input tables of a folder.

A folder holds one Parquet table per input (``drugs.parquet``, ``purchases.parquet`` ...).
Reads are lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PUBLICATION_TABLES = ("articles_csv", "articles_json", "trials")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def file_versions(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of the files of a stored table, in order; empty if there is none."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return ()
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files.listStatus(folder)))
