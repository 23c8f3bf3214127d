"""Token counts of a byte-level BPE vocabulary, without producing token ids.

A text is cut at the vocabulary's special strings (one token each) and then into chunks by the
byte-level split pattern. Within a chunk the lowest-ranked adjacent pair is merged again and
again: a heap yields the pairs by rank, a doubly linked list keeps neighbours. The number of
tokens is the number of initial byte symbols minus the number of merges. Each task counts a
distinct chunk once and reuses the count.

A null or empty text has no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import documents

# The split pattern of byte-level BPE vocabularies.
CHUNK_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Remembered chunks per task, and the longest chunk worth remembering.
MAX_REMEMBERED, MAX_REMEMBERED_CHARS = 1_000_000, 64
MAX_TOKENS = 512


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class ChunkCounts(dict):
    """Token counts by chunk, computed when first asked for."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()

    def __missing__(self, chunk: str) -> int:
        count = self.count(chunk)
        if len(chunk) <= MAX_REMEMBERED_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[chunk] = count
        return count

    def count(self, chunk: str) -> int:
        ranks = self.ranks
        parts: list[str | None] = [self.symbols[byte] for byte in chunk.encode()]
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [
            (ranks[pair], at, pair) for at, pair in enumerate(zip(parts, parts[1:])) if pair in ranks
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            # A pair is stale once either side was merged with another neighbour.
            if right >= size or (parts[left], parts[right]) != pair:
                continue
            merged = pair[0] + pair[1]
            parts[left], parts[right] = merged, None
            merges += 1
            following, previous = after[right], before[left]
            after[left] = following
            if following < size:
                before[following] = left
                if (rank := ranks.get(new := (merged, parts[following]))) is not None:
                    heapq.heappush(heap, (rank, left, new))
            if previous >= 0 and (rank := ranks.get(new := (parts[previous], merged))) is not None:
                heapq.heappush(heap, (rank, previous, new))
        return size - merges


def read_vocabulary(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """The merges by rank and the special strings of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in tokenizer["model"]["merges"]]
    return merges, [token["content"] for token in tokenizer["added_tokens"]]


def token_counter(spark: SparkSession, vocabulary_path: str):
    """A column function from text to its number of tokens.

    The merges are read once here and broadcast; their number is fixed by the vocabulary.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("long")
    def count_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges, specials = vocabulary.value
        counts, chunks = ChunkCounts(merges), regex.compile(CHUNK_PATTERN).findall
        special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            parts = special.split(text)
            return len(parts) - 1 + sum(counts[chunk] for part in parts for chunk in chunks(part))

        for batch in texts:
            yield pd.Series([tokens(text) for text in batch], dtype="int64")

    return count_tokens


def count_tokens(docs: DataFrame, vocabulary_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per document its size in UTF-8 bytes, its number of tokens and whether that exceeds ``max_tokens``."""
    text: Column = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counter(docs.sparkSession, vocabulary_path)(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Token counts of every document of the corpus."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, tables_dir), path)
