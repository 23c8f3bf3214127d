"""Readers for delivered text files: CSV with a header row and JSON array files.

Every column is read as text: no type inference, so ``000000000123`` keeps its zeros.

CSV columns are bound by header name, not position. Spark's CSV reader applies one schema
by position to every file, so files whose headers are ordered differently would be silently
misaligned. The reader therefore groups the files by header layout (the driver reads each
file's first line, without a Spark job), reads each layout with a schema in its own order, and
unites the groups by name. Layouts are few (one per producer version), so this adds a handful of scans at most.
"""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header reads in flight at once when many files are listed.
HEADER_READERS = 16

# Double quotes around values, an inner quote written twice.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The data files under ``paths`` (files or folders), from Spark's own file listing."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    # The listing gives encoded addresses; readers take plain paths.
    hadoop, java = spark._jvm.org.apache.hadoop.fs, spark._jvm.java
    return sorted(hadoop.Path(java.net.URI(file)).toString() for file in spark.read.text(paths).inputFiles())


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of one CSV file's header row, which alone is read, through Hadoop's file system.

    Names that are missing or stand twice cannot be asked for: they get their position behind them.
    """
    hadoop, io, settings = spark._jvm.org.apache.hadoop, spark._jvm.java.io, spark._jsc.hadoopConfiguration()
    file = hadoop.fs.Path(path)
    stream = file.getFileSystem(settings).open(file)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(settings).getCodec(file)
        text = io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = iter(io.BufferedReader(text).readLine, None)
        header = next(csv.reader(line.removeprefix("\ufeff") + "\n" for line in lines if line), [])
    finally:
        stream.close()
    often = Counter(name.lower() for name in header)
    return [name if name and often[name.lower()] == 1 else f"{name}_{place}" for place, name in enumerate(header)]


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    multi_line: bool = False,
) -> DataFrame:
    """CSV files with a header row as all-text ``columns``, each found by its header name.

    A column absent from a file's header comes back null for that file's rows; extra
    columns are ignored. Empty fields read as null. Leading and trailing spaces and tabs
    inside values are kept.
    """
    files = list_files(spark, paths)
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: tuple(csv_header(spark, f)), files))
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f, header in zip(files, headers):
        if header:  # an empty file has no rows
            layouts[header].append(f)
    if not layouts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    parts = []
    for header, files in layouts.items():
        schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
        part = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .csv(files)
        )
        parts.append(
            part.select(
                *[F.col(c) if c in header else F.lit(None).cast("string").alias(c) for c in columns]
            )
        )
    return reduce(DataFrame.unionByName, parts)


def read_json_arrays(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    mode: str = "FAILFAST",
    encoding: str | None = None,
) -> DataFrame:
    """JSON files each holding one array of objects, one row per element, under ``schema``.

    A number read into a text field keeps its digits (``9`` gives ``'9'``). By default a file
    that is not valid JSON fails the read instead of yielding all-null rows (``mode`` takes
    Spark's other parse modes). Each file is parsed whole by one task, as a JSON array cannot
    be split.

    To keep every digit of ``1.10``, Spark goes back to the file for each number that it reads
    as text. Where such numbers are whole, name the ``encoding`` of the files: each is then read
    once. Fractions would be written anew (``1.1``), and a byte order mark is refused.
    """
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", mode)
    if encoding:
        reader = reader.option("encoding", encoding)
    return reader.json(paths)


def write_csv_text(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as CSV with a header, every value quoted, inner quotes doubled.

    An existing folder at ``path`` is replaced only with ``replace=True``.
    """
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .options(**CSV_OPTIONS)
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
