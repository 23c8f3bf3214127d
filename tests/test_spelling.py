"""Misspelled terms against every word compared with every term, on invented titles."""

from __future__ import annotations

import re
from collections import Counter

from termweave import schemas
from termweave.operators import spelling

# Made-up titles with terms misspelt on purpose.
TITLES = [
    "Ethanl and ETHANOL in mice", "ethanl, ethanl!", "ethanoll ethanal methanol", "ethnaol swapped", "épinéphrine epinephrine",
    "ab12cdef", "vitamind trial", None, "", "aspirins and aspirin", "aspirins and aspirin",
]
TERMS = [" Ethanol ", "ethanol", "Methanol", "EPINÉPHRINE", "vitamin d", "aspirin", "aspi", None, "  ", "ethana"]


def distance_is_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelled_mentions_match_brute_force(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    drugs = spark.createDataFrame([("A", t) for t in TERMS], schemas.DRUGS)
    terms = {t.lower().strip() for t in TERMS if t is not None}
    counts = Counter(w for t in TITLES if t for w in set(re.findall(r"[^\W\d_]+", t.lower())))
    expected = {
        (w, t, n) for w, n in counts.items() if w not in terms for t in terms if len(t) >= 6 and distance_is_one(w, t)
    }
    got = [tuple(r) for r in spelling.misspelled_mentions(titles, drugs).collect()]
    assert sorted(got) == sorted(expected)
    assert ("vitamind", "vitamin d", 1) in expected


def test_no_terms_give_no_rows(spark):
    titles = spark.createDataFrame([("aspirin",)], "title string")
    assert spelling.misspelled_mentions(titles, spark.createDataFrame([], schemas.DRUGS)).collect() == []
