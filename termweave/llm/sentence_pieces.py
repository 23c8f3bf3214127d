"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a space as the marker U+2581. When no piece of a model continues past a
marker that follows other text, segmentation never crosses the start of a marked word. Each
distinct marked word then needs to be segmented only once per task, and the ids of a text are
the ids of its words joined back in order. Models for which this does not hold are refused.

A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import documents

MARKER = "▁"
# A marked word: its leading markers and everything up to the next marker.
MARKED_WORD = f"{MARKER}+[^{MARKER}]*"
# Remembered words per task, and the longest word worth remembering.
MAX_REMEMBERED, MAX_REMEMBERED_CHARS = 250_000, 64
# Texts handled at once within a task.
TEXTS_AT_ONCE = 256


def read_model(path: str) -> bytes:
    """The model file, after checking that its words can be segmented one by one."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for i in range(pieces.get_piece_size()) if MARKER in (p := pieces.id_to_piece(i)).lstrip(MARKER)]
    if crossing:
        raise ValueError(f"pieces continue past a word marker, for example {crossing[0]!r}")
    # The texts below change under normalisation, white-space trimming or without a leading marker.
    if any(pieces.decode(pieces.encode(text)) != text for text in ("  a  b ", "ﬁ\t　①")) or (
        pieces.encode("a", out_type=str)[0][0] != MARKER
    ):
        raise ValueError("the model normalises texts or adds no leading marker")
    return model


class WordTable(dict):
    """Piece ids by marked word."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A single marker stands alone only at the end of a text.
        self.last_marker = self.pieces.encode("a ")[len(self.pieces.encode("a")) :]

    def learn(self, words: set[str]) -> None:
        """Segment the words the table lacks. The encoder itself puts one marker in front."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[MARKER] = self.last_marker
        new = [word for word in words if word not in self]
        self.update(zip(new, self.pieces.encode([word[1:] for word in new], num_threads=1)))

    def forget_long(self, words: set[str]) -> None:
        for word in words:
            if len(word) > MAX_REMEMBERED_CHARS:
                del self[word]


def encoder(spark: SparkSession, model_path: str):
    """A column function from text to its piece ids."""
    model = spark.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, words_of = WordTable(model.value), re.compile(MARKED_WORD).findall

        def ids_of(texts: list[str | None]) -> pa.Array:
            # A leading marker belongs to every text that is not empty.
            marked = [words_of(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
            distinct = set(chain.from_iterable(marked))
            table.learn(distinct)
            ids = [list(chain.from_iterable(map(table.__getitem__, words))) for words in marked]
            table.forget_long(distinct)
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=offsets[-1])
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

        for batch in batches:
            parts = [
                ids_of(batch.slice(start, TEXTS_AT_ONCE).to_pylist()) for start in range(0, len(batch), TEXTS_AT_ONCE)
            ]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, model_path: str):
    """A column function from piece ids to text."""
    model = spark.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts: list[str] = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                ids = [row or [] for row in batch.slice(start, TEXTS_AT_ONCE).to_pylist()]
                texts += pieces.decode(ids, num_threads=1)
            yield pa.array(texts, pa.string())

    return decode


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document its piece ids and the text they decode to: ``doc_id, ids, decoded``."""
    spark = docs.sparkSession
    encoded = docs.select("doc_id", encoder(spark, model_path)(F.coalesce(F.col("text"), F.lit(""))).alias("ids"))
    return encoded.withColumn("decoded", decoder(spark, model_path)(F.col("ids")))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """For every document of the corpus the number of pieces and digests of the ids and of the decoded text."""
    coded = encode_and_decode(documents(spark, tables_dir), model_path or default_model())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
