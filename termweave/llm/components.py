"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component``.

    ``links`` has two columns of ids, in any direction and possibly repeated. Each round an id
    takes the smallest label among its neighbours and its own label's label, so chains shrink
    by halves. Labels only fall, hence an unchanged sum of labels means that none changed.
    """
    left, right = links.columns
    one_way = links.select(F.col(left).alias("id"), F.col(right).alias("other"))
    links = stored(one_way.union(one_way.select("other", "id")).where("id != other").distinct(), "links")
    labels = stored(links.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    total = None
    while total != (now := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]):
        total = now
        known = labels.select(F.col("id").alias("other"), F.col("component").alias("next"))
        labels = stored(
            labels.union(links.join(known, "other").select("id", "next"))
            .union(labels.join(known, F.col("component") == F.col("other")).select("id", "next"))
            .groupBy("id")
            .agg(F.min("component").alias("component")),
            "labels",
        )
    return labels
