"""A keyed table stored as immutable versions with a manifest log, for idempotent merges.

Rows live in ``buckets`` buckets by a hash of their key columns. A merge rewrites only the
buckets its batch touches, into a folder named uniquely for that attempt, and then appends
a manifest row per bucket to the log: the new folder for touched buckets, the previous one
for the others (copy on write per bucket). Nothing is ever overwritten or deleted.

A version counts only once its manifest is in the log, so a writer that dies half-way
leaves the previous version current, and a retry writes fresh folders. Merge jobs use the
micro-batch or arrival-batch id as the version number and skip any batch whose version is
already committed: replaying a batch after a failure never applies it twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("bucket", T.IntegerType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("writer", T.StringType()),
    ]
)

# Manifest row of a version whose table is empty.
_NO_BUCKET = -1

DEFAULT_BUCKETS = 16


class VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets
        # Last committed version, its bucket folders and who wrote it, as far as known here.
        self._last: tuple[int, dict[int, str], str | None] | None = None

    @property
    def _log(self) -> str:
        return f"{self.root}/_manifest"

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _committed(self) -> tuple[int, dict[int, str], str | None]:
        if self._last is None:
            self._last = self._read_last_manifest()
        return self._last

    def _read_last_manifest(self) -> tuple[int, dict[int, str], str | None]:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
            top = log.agg(F.max("version")).first()[0]
        except Exception as err:  # no manifest yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return -1, {}, None
            raise
        if top is None:
            return -1, {}, None
        rows = log.where(F.col("version") == F.lit(top)).collect()
        return int(top), {int(r.bucket): r.path for r in rows if r.bucket != _NO_BUCKET}, rows[0].writer

    def last_version(self) -> int:
        """Highest committed version, or -1 when nothing is committed yet."""
        return self._committed()[0]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _log_rows(self, manifest: list[tuple]) -> DataFrame:
        """These few rows as literals, which one task writes without starting Python workers."""
        rows = [F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, _LOG_SCHEMA))) for row in manifest]
        return self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))

    def current(self) -> DataFrame:
        """The committed table: every bucket of the latest version (empty before the first)."""
        return self._read(sorted(self._committed()[1].values()))

    def apply(
        self,
        version: int,
        batch: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        writer: str | None = None,
    ) -> bool:
        """Commit ``merge(stored rows of the buckets batch touches)`` as ``version``; True if applied.

        ``merge`` returns the new rows of those buckets; the batch's keys fall in them by
        construction. Skipped when ``version`` is already committed.

        ``writer`` names whoever numbers the versions. The numbers of another writer mean
        other batches, so a table that one writer has begun raises an error for any other.
        """
        last, folders, known = self._committed()
        if writer and known and writer != known:
            raise ValueError(f"{self.root} is filled by {known}; {writer} needs a table of its own, or the old checkpoint")
        if version <= last:
            return False
        touched = sorted(r[0] for r in batch.select(self.bucket_of().alias("b")).distinct().collect())
        new_folders = dict(folders)
        if touched:
            before = self._read([folders[b] for b in touched if b in folders])
            merged = merge(before).select(*self.schema.fieldNames()).withColumn("_bucket", self.bucket_of())
            folder = f"{self.root}/v{version:012d}-{uuid.uuid4().hex}"
            # A bucket's rows come together first, or every task would write a small file into each bucket.
            merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
            # Buckets that received rows, from the folder listing (no job).
            written = {
                int(m.group(1))
                for f in self._read([folder]).inputFiles()
                if (m := re.search(r"/_bucket=(\d+)/", f))
            }
            for b in touched:
                if b in written:
                    new_folders[b] = f"{folder}/_bucket={b}"
                else:  # the merge left this bucket empty
                    new_folders.pop(b, None)
        writer = writer or known
        manifest = [(version, b, p, writer) for b, p in sorted(new_folders.items())] or [(version, _NO_BUCKET, "", writer)]
        self._log_rows(manifest).write.mode("append").parquet(self._log)
        self._last = (version, new_folders, writer)
        return True
