"""Date layouts and cleaners on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave import schemas
from termweave.functions import dates
from termweave.operators import cleaning

# raw text -> (table cleaner, cleaner with default, article cleaner's ISO rewrite then fill)
DATE_CASES = {
    "9 March 2021": ("03/09/2021", "03/09/2021", "9 March 2021"),
    "2021-03-09": ("03/09/2021", "03/09/2021", "03/09/2021"),
    "03/09/2021": ("03/09/2021", "03/09/2021", "03/09/2021"),
    "03-09-2021": ("03/09/2021", "03/09/2021", "03-09-2021"),
    "17/08/2021": ("08/17/2021", "01/01/1900", "17/08/2021"),
    "05/04/2019": ("05/04/2019", "05/04/2019", "05/04/2019"),
    "3/9/2021": (None, "01/01/1900", "3/9/2021"),
    "31/02/2021": (None, "01/01/1900", "31/02/2021"),
    "2021-13-45": (None, "01/01/1900", "01/01/1900"),
    "2020-02-30": (None, "01/01/1900", "01/01/1900"),
    " 03/05/2020": (None, "01/01/1900", " 03/05/2020"),
    "Spring 2020": (None, "01/01/1900", "Spring 2020"),
    "": (None, "01/01/1900", ""),
    None: (None, "01/01/1900", "01/01/1900"),
}


def test_date_policies(spark):
    df = spark.createDataFrame([(k,) for k in DATE_CASES], "d string")
    got = {
        r.d: (r.a, r.b, r.c)
        for r in df.select(
            "d",
            dates.normalize_date("d").alias("a"),
            dates.normalize_date_with_default("d").alias("b"),
            cleaning.clean_article_dates("d").alias("c"),
        ).collect()
    }
    assert got == DATE_CASES


def test_rewrite_iso_date_gives_null_for_impossible_day(spark):
    df = spark.createDataFrame([("2021-13-45",), ("2021-03-09",), ("junk",)], "d string")
    out = {r.d: r.x for r in df.select("d", dates.rewrite_iso_date("d").alias("x")).collect()}
    assert out == {"2021-13-45": None, "2021-03-09": "03/09/2021", "junk": "junk"}


def test_normalize_column_names_renames_by_position_and_rewrites_dates(spark):
    df = spark.createDataFrame([("1", "2021-03-09", "x")], ["  My Id ", " Date ", "a.b"])
    out = cleaning.normalize_column_names(df)
    assert out.columns == ["my_id", "date", "a.b"]
    assert out.first()["date"] == "03/09/2021"


def test_conform_schema_casts_appends_and_keeps_extras(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("missing", T.StringType())])
    df = spark.createDataFrame([("7", "extra"), ("not a number", "e2")], "n string, other string")
    out = cleaning.conform_schema(df, schema)
    assert out.columns == ["n", "other", "missing"]
    assert dict(out.dtypes) == {"n": "int", "other": "string", "missing": "string"}
    assert [tuple(r) for r in out.collect()] == [(7, "extra", None), (None, "e2", None)]


def test_drop_null_by_schema_only_drops_required_fields(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (2, "")], "a int, b string")
    nullable = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    required = T.StructType([T.StructField("a", T.IntegerType(), False), T.StructField("b", T.StringType())])
    assert cleaning.drop_null_by_schema(df, nullable).count() == 3
    assert sorted(r.a for r in cleaning.drop_null_by_schema(df, required).collect()) == [1, 2]


def test_clean_articles_keeps_blanks_and_zero_padded_ids(spark):
    rows = [
        ("000000000123", "  ", "2020-01-05", "J"),
        ("", "t", None, "J"),
        (None, "t", "2020-01-05", "J"),
        ("1", None, "x", "J"),
        ("2", "t", "x", None),
    ]
    out = cleaning.clean_articles(spark.createDataFrame(rows, schemas.ARTICLES))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("", "t", "01/01/1900", "J"),
        ("000000000123", "  ", "01/05/2020", "J"),
    ]


def test_clean_table_is_idempotent(spark):
    df = spark.createDataFrame([("1", "a", "2021-03-09", "j", "P1")], inputs_trials_schema())
    once = cleaning.clean_trials(df)
    twice = cleaning.clean_trials(once)
    assert once.collect() == twice.collect()


def inputs_trials_schema():
    from termweave.plans.inputs import TRIALS_RAW

    return TRIALS_RAW


def test_union_by_name_aligns_reordered_columns(spark):
    a = spark.createDataFrame([("t", "j", "d", "pubmed")], "title string, journal string, date string, type string")
    b = spark.createDataFrame([("d2", "clinical", "t2", "j2")], "date string, type string, title string, journal string")
    out = cleaning.union_by_name(a, b)
    assert sorted(tuple(r) for r in out.collect()) == [("t", "j", "d", "pubmed"), ("t2", "j2", "d2", "clinical")]


def test_cast_columns_keeps_order_and_types(spark):
    df = spark.createDataFrame([(-5, 7, 1.5)], "a long, b long, c double")
    out = cleaning.cast_columns(df, ["a"], "string")
    assert out.dtypes == [("a", "string"), ("b", "bigint"), ("c", "double")]
    assert out.first()["a"] == "-5"


@pytest.mark.parametrize("value,blank", [("", True), ("  \t", True), (" a ", False)])
def test_is_blank(spark, value, blank):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(dates.is_blank(F.col("v"))).first()[0] is blank
