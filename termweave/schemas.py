"""Declared schemas of the raw inputs and of the tables the library produces.

Every field of the publication inputs is nullable text: the feeds arrive dirty and
typing happens in the cleaning operators, never at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Term dictionary: classification code and the term looked for in titles.
DRUGS = T.StructType([T.StructField("atccode", S), T.StructField("drug", S)])

# Article feeds (CSV and JSON deliver the same shape).
ARTICLES = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("title", S),
        T.StructField("date", S),
        T.StructField("journal", S),
    ]
)

# Trial registry export. ``phase`` is not declared: conforming keeps it as an extra column.
TRIALS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("scientific_title", S),
        T.StructField("date", S),
        T.StructField("journal", S),
    ]
)

# A publication aligned to one shape, whatever its source.
PUBLICATIONS = T.StructType(
    [
        T.StructField("title", S),
        T.StructField("journal", S),
        T.StructField("date", S),
        T.StructField("type", S),
    ]
)

# One mention: a dictionary term found in a publication title.
EDGES = T.StructType(
    [
        T.StructField("drug", S),
        T.StructField("journal", S),
        T.StructField("date", S),
        T.StructField("type", S),
        T.StructField("title", S),
    ]
)

MENTION = T.StructType(
    [
        T.StructField("journal", S),
        T.StructField("date", S),
        T.StructField("type", S),
        T.StructField("title", S),
    ]
)

# The nested graph: one row per term with all of its mentions.
GRAPH = T.StructType(
    [
        T.StructField("drug", S),
        T.StructField("mentions", T.ArrayType(MENTION)),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("prod_id", T.LongType()),
        T.StructField("prod_price", T.DecimalType(18, 2)),
        T.StructField("prod_qty", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_type", S),
        T.StructField("product_name", S),
    ]
)

# Source tags of the two publication kinds.
ARTICLE_TYPE = "pubmed"
TRIAL_TYPE = "clinical"
