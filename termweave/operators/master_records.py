"""One record for each publication that several sources describe, each with gaps of its own.

Two records describe one publication when they share an id, or a title and a date. Links are
followed transitively, over the ids and the dated titles themselves: records only point to them,
so the search handles one row per pair of id and dated title, however often a record is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.dates import normalize_date
from termweave.functions.titles import comparable, evenly_spaced
from termweave.operators.graph_algorithms import connected_groups
from termweave.runtime import stored

FIELDS = ("id", "title", "date", "journal")


def keyed_records(records: DataFrame) -> DataFrame:
    """``records`` with ``id_key`` and ``title_key``, null where the record links nothing by it.

    Ids are compared without leading zeros; titles without regard to case and spacing. A dated title
    is kept as its digest, as the search for linked records moves these keys many times.
    """
    id_key = F.when(evenly_spaced("id") != "", F.nullif(F.regexp_replace("id", "^0+", ""), F.lit("")))
    dated_title = F.concat(normalize_date("date"), F.lit(" "), comparable("title"))
    return records.select(*FIELDS, F.concat(F.lit("id "), id_key).alias("id_key"), F.base64(F.unhex(F.md5(dated_title))).alias("title_key"))


def publication_of_key(records: DataFrame) -> DataFrame:
    """``key, publication`` for the keys of records that have both an id and a dated title."""
    links = stored(records.where("id_key IS NOT NULL AND title_key IS NOT NULL").select("id_key", "title_key").distinct(), "record_links")
    by_id = stored(connected_groups(links, "id_key", "title_key"), "record_links")
    by_title = links.join(by_id, "id_key").groupBy("title_key").agg(F.min("label"))
    return by_id.union(by_title).toDF("key", "publication")


def master_records(records: DataFrame) -> DataFrame:
    """``id, title, date, journal, n_records``: one row per publication.

    Each field holds the value that most of the publication's records give, the smallest of
    equally frequent ones; null and blank values have no say. Each task counts the values of its
    records before they are shuffled, so only a publication's distinct values meet in one task.
    """
    keyed = stored(keyed_records(records), "keyed_records")
    key = F.coalesce("id_key", "title_key")
    values = [F.when(evenly_spaced(c) != "", F.col(c)).alias(c) for c in FIELDS]
    linked = keyed.where(key.isNotNull()).select(key.alias("key"), *values)
    linked = linked.join(publication_of_key(keyed), "key", "left")
    merged = linked.groupBy(F.coalesce("publication", "key").alias("publication")).agg(
        *(F.mode(c, True).alias(c) for c in FIELDS), F.count("*").alias("n_records")
    )
    alone = keyed.where(key.isNull()).select(*values, F.lit(1).cast("long").alias("n_records"))
    return merged.drop("publication").unionByName(alone)
