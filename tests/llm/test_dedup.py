"""Exact, near-duplicate and line de-duplication against brute force on small invented rows."""

from __future__ import annotations

import random
import re
import uuid

import duckdb

from termweave.llm import components, exact_dedup, line_dedup, near_duplicates
from termweave.runtime import scratch_path

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def new_index(spark):
    return exact_dedup.DigestIndex(spark, scratch_path(spark, f"index_{uuid.uuid4().hex}"), buckets=4)


def test_exact_copies_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    want = sorted(con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, sf001).collect())) == want


def test_copies_within_and_across_deliveries(spark):
    index = new_index(spark)
    rows = [(1, "a", "x"), (1, "a", "y"), (2, "A", "z"), (None, "q", "z"), (None, None, None), (5, "", None), (6, "É", "")]
    # An extra column shares the name of an internal one.
    docs = spark.createDataFrame(rows, DOCS + ", digest string")
    kept = exact_dedup.drop_copies(docs, index)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(2, "A"), (None, "q"), (5, ""), (6, "É")}
    later = spark.createDataFrame([(9, "a"), (10, "new"), (11, "é")], DOCS)
    decided = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()}
    assert decided == {9: (2, False), 10: (10, True), 11: (11, True)}
    assert exact_dedup.deduplicate(later.where("1 = 0"), index).count() == 0


def groups_by_brute_force(rows, size, percent=80):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        width = min(size, len(words))
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()

    sets = {i: shingles(text) for i, text in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    # Small blocks let groups of this size pass through several cells.
    monkeypatch.setattr(near_duplicates, "SIGNATURE_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "TEXT_BLOCK", 8)
    pick = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    bases = [[pick.choice(words) for _ in range(60)] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One"), (4, "one "), (5, "one two"), (6, "two one")]
    for i in range(7, 130):
        text = list(bases[0 if i % 2 else i % 6])
        for _ in range(pick.randrange(6)):
            text[pick.randrange(60)] = pick.choice(words)
        rows.append((i, " ".join(text)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_brute_force(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b", "u"), (None, "a b", "v"), (2, "A  b", "w"), (2, "A  b", "w")]
    docs = spark.createDataFrame(rows, DOCS + ", component string")
    assert sorted(near_duplicates.drop_near_duplicates(docs).collect(), key=str) == sorted(docs.collect()[:2], key=str)
    assert near_duplicates.near_duplicates(docs.where("1 = 0")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    labels = components.connected_components(links)
    assert labels.count() == 301
    assert labels.where("component != 0").count() == 0


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(3)
    bases = ["".join(pick.choice("abc é") for _ in range(pick.randrange(18, 60))) for _ in range(40)]
    bases += ["".join(pick.choice("abcdefgh é") for _ in range(size)) for size in range(1, 21) for _ in range(2)]

    def edited(line):
        for _ in range(pick.choice([0, 1, 1, 2])):
            at, cut = pick.randrange(len(line) + 1), pick.randrange(2)
            line = line[:at] + pick.choice(["", "a", "b"]) + line[at + cut :]
        return line

    rows = [(i, "\n".join(edited(pick.choice(bases)) for _ in range(pick.randrange(6)))) for i in range(300)]
    seen, want = [], {}
    for i, text in rows:
        for number, line in enumerate(text.split("\n")):
            if WORD.search(line):
                if any(line == other or min(len(line), len(other)) >= 10 and one_edit_apart(line, other) for other in seen):
                    want.setdefault(i, []).append(number)
                seen.append(line)
    docs = spark.createDataFrame([*rows, (None, bases[0]), (999, None)], DOCS)
    assert {r.doc_id: r.dropped_lines for r in line_dedup.repeated_lines(docs).collect()} == want
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert cleaned[None] == bases[0] and cleaned[999] is None
    for i, text in rows:
        assert cleaned[i] == "\n".join(l for n, l in enumerate(text.split("\n")) if n not in want.get(i, []))


def test_short_lines_are_copies_only_when_equal(spark):
    # One edit apart, at and around the length from which lines are cut.
    pairs = [(mark * size, mark * (size + 1)) for mark, size in zip("abcdef", (10, 14, 15, 16, 17, 19))]
    different = [("{", "}"), ("x = 1", "x = 2"), ("No", "Go"), ("Page 1", "Page 2"), ("g" * 9, "g" * 10)]
    earlier, later = zip(("Menu", "Menu"), ("Contents: a", "Contents: b"), *pairs, *different)
    docs = spark.createDataFrame([(1, "\n".join(["", " \t", *earlier])), (2, "\n".join(["", " \t", *later]))], DOCS)
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(2, list(range(2, 10)))]
    assert line_dedup.repeated_lines(docs.where("1 = 0")).count() == 0


def test_a_repeated_delivery_keeps_the_same_documents(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], DOCS)
    second = spark.createDataFrame([(4, "b"), (5, "c"), (6, "C")], DOCS)
    for _ in range(2):
        assert {r.doc_id for r in exact_dedup.drop_copies(first, index, "monday").collect()} == {2, 3}
    for _ in range(2):
        assert {r.doc_id for r in exact_dedup.drop_copies(second, index, "tuesday").collect()} == {6}
    assert index.read().count() == 3
