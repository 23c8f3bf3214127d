"""Parsing and fingerprints, on invented texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from termweave.llm import document_fingerprints as fingerprints


def invented_text(words, seed):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 9))) for _ in range(words))


def names_of(text, levels=3):
    symbols, starts = fingerprints.BYTE_CODES[np.frombuffer(text.encode(), np.uint8)], np.array([0])
    for _ in range(levels):
        symbols, starts = fingerprints.phrases(symbols, starts)
    return symbols.tolist()


def test_equal_passages_are_cut_alike_at_any_offset():
    passage = invented_text(400, 1)
    alone = names_of(passage)
    for before in ("", "x", "Some words first. " * 7, " " * 1001):
        inside = names_of(before + passage + " and an end")
        # Only phrases at the ends of the passage may differ.
        assert len(set(alone[2:-3]) - set(inside)) <= 3
        assert len(alone) > 100


def test_phrases_are_bounded_and_pieces_do_not_touch():
    texts = [invented_text(50, 2), "a", "aaaaaaaaaa", "abababababababababab", "b", invented_text(30, 3)]
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    together = fingerprints.sketches(data)
    for number, piece in enumerate(data):
        assert (fingerprints.sketches([piece])[0] == together[number]).all()
    symbols = fingerprints.BYTE_CODES[data[0]]
    names, _ = fingerprints.phrases(symbols, np.array([0]))
    assert len(symbols) / 12 <= len(names) <= len(symbols) / 2 + 1


def test_fingerprints_of_odd_texts(spark, monkeypatch):
    long_text = invented_text(60_000, 4)
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 50_000)
    half = len(long_text) // 2
    rows = [
        (1, long_text, long_text), (2, None, ""), (3, "", "x"), (4, "é", "é"), (5, "\x00" * 5000, "\x00" * 5000),
        (6, long_text, "new start " + long_text[:half] + invented_text(30_000, 5)), (7, long_text, invented_text(60_000, 6)),
        (8, "Grüße " * 3, "Grüße " * 3 + "!"), (9, None, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint string, other string")
    shown = table.select(
        "doc_id", fingerprints.fingerprint("fingerprint").alias("a"), fingerprints.fingerprint("other").alias("b")
    ).withColumn("near", fingerprints.likeness("a", "b"))
    got = {row.doc_id: row for row in shown.collect()}
    assert [got[i].near for i in (1, 2, 3, 4, 5, 9)] == [1, 1, 0, 1, 1, 1]
    assert got[2].a == got[3].a == "" and len(got[1].a) == len(got[4].a) == 2 * 3 * fingerprints.COORDINATES
    # Half the text in common is a third of all phrases; short phrases also meet by chance.
    assert 0.2 < got[6].near < 0.6 and got[7].near < 0.15
    assert shown.where("1 = 0").select(F.max("near")).first()[0] is None
