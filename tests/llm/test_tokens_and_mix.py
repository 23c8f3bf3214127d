"""Token counts and piece coding against the tokenizer libraries, source mixing, and the pipeline's stages."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from termweave.llm import sentence_pieces, source_mix, token_counts

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def odd_texts():
    pick = random.Random(1)
    parts = [
        "a", "b", " ", "  ", "\n", "\t", "▁", "日", "é", "̈", "\x00", "<s>", "the ", "'ve", "Don't", " ①", "٣", "😀",
        "ab" * 200, " " * 100, "ﬁ", "<|endoftext|>", "\u0085", "　",
    ]
    return [None, "", " ", "▁", "▁▁a", "x" * 5000] + ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(800)]


def test_token_counts_equal_the_library(spark, vocabularies, odd_texts):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), DOCS)
    for row in token_counts.count_tokens(docs, path).collect():
        text = odd_texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), repr(text)
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 512)


def test_pieces_equal_the_library(spark, vocabularies, odd_texts):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), DOCS)
    for row in sentence_pieces.encode_and_decode(docs, path).collect():
        ids = library.encode(odd_texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids)), repr(odd_texts[row.doc_id])


def test_mix_reaches_target_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 3 = 0, null, 'b') AS source")
    mixed = source_mix.mix_sources(docs, {None: 3, "b": 1})
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # Poisson counts: six standard deviations around 4500 and 1500.
    assert abs(counts[None] - 4500) < 6 * 4500**0.5 and abs(counts["b"] - 1500) < 6 * 1500**0.5
    assert sorted(mixed.collect(), key=str) == sorted(source_mix.mix_sources(docs, {None: 3, "b": 1}).collect(), key=str)
    assert source_mix.mix_sources(docs.where("1 = 0")).count() == 0


def test_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text", "'a' AS source")
    copies = source_mix.replicate(docs, epochs=2.0).groupBy("doc_id").count().groupBy("count").count().collect()
    seen = {r[0]: r[1] / 20_000 for r in copies}
    assert abs(seen[1] - 0.2707) < 0.02 and abs(seen[2] - 0.2707) < 0.02 and abs(seen[4] - 0.0902) < 0.015


def test_tiny_sources_show_their_rate_and_can_be_bounded(spark):
    docs = spark.range(2001).selectExpr("id AS doc_id", "repeat('x', if(id = 0, 10, 2000)) AS text", "if(id = 0, 'tiny', 'large') AS source")
    tiny = source_mix.replicate(docs).where("source = 'tiny'").collect()
    rate = tiny[0].mix_rate
    assert rate > 500 and abs(len(tiny) - rate) < 6 * rate**0.5
    bounded = source_mix.replicate(docs, max_rate=5).where("source = 'tiny'").collect()
    assert len(bounded) < 25 and {row.mix_rate for row in bounded} <= {5.0}


def test_every_stage_takes_odd_and_empty_tables(spark, vocabularies, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 150")
    nothing = spark.createDataFrame([(None, None, None, None, None)], docs.schema)
    for rows in (docs.unionByName(nothing).unionByName(docs.limit(5)), docs.where("1 = 0")):
        for _, stage in corpus_pipeline.STAGES:
            before, rows = rows, stage(spark, rows, sf001)
            if stage is not corpus_pipeline.encode:
                assert rows.columns == before.columns
        rows.collect()
