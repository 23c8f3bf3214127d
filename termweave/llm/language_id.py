"""Language identification with string kernels.

Two texts are as similar as the sets of character n-grams they contain (lengths 1 to 3, present
or not): common n-grams over the geometric mean of both set sizes. A bounded sample of labelled
documents trains kernel ridge regression, one language against the rest, in the Nyström
approximation: texts are described by their similarity to a few landmark texts. Scoring is a
product of two matrices per batch: n-gram presence by landmarks, then by languages.

Whole texts are read. A null text, or one without any letter, gets ``und`` with score 0, and so
does every text when no labelled document exists. Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termweave.llm.columns import documents
from termweave.runtime import broadcast_if_small

LONGEST_NGRAM = 3
HASH_BITS = 14
# Labelled documents per language: for training, and of these as landmarks.
SAMPLE_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 500, 32
RIDGE = 1e-3
TEXTS_AT_ONCE = 128
UNKNOWN = "und"

# ASCII characters other than letters count as a break.
IS_BREAK = np.array([not chr(c).isalpha() for c in range(128)])
CODE_POINTS = 0x110000


def ngram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams the text contains, in lower case."""
    present = np.zeros(1 << HASH_BITS, bool)
    symbols = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    symbols[IS_BREAK[np.minimum(symbols, 127)] & (symbols < 128)] = 32
    codes = np.zeros(len(symbols) + 1, np.uint64)
    for length in range(1, min(LONGEST_NGRAM, len(symbols)) + 1):
        codes = codes[:-1] * np.uint64(CODE_POINTS + 1) + symbols[length - 1 :] + np.uint64(1)
        present[(codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)] = True
    return present


def normalised(presence: np.ndarray) -> np.ndarray:
    """Presence rows scaled to length 1, so that their product is the kernel."""
    return presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1)).astype(np.float32)


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # n-grams by landmarks
    coefficients: np.ndarray  # landmarks by languages


def fit(presence: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression on the landmarks, which are the first samples of each language."""
    languages = sorted(set(labels))
    labelled = np.array(labels)
    vectors = normalised(presence)
    chosen = np.concatenate([np.flatnonzero(labelled == name)[:LANDMARKS_PER_LANGUAGE] for name in languages])
    landmarks = vectors[chosen].T.copy()
    similarity = (vectors @ landmarks).astype(np.float64)
    among = (landmarks.T @ landmarks).astype(np.float64)
    wanted = np.where(labelled[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    system = similarity.T @ similarity + RIDGE * len(labels) * among + 1e-6 * np.eye(len(chosen))
    return Model(languages, landmarks, np.linalg.solve(system, similarity.T @ wanted).astype(np.float32))


def training_sample(docs: DataFrame) -> DataFrame:
    """At most ``SAMPLE_PER_LANGUAGE`` labelled documents of each language, chosen by hash: ``lang, presence``."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE)
        .select(F.col("doc_id").alias("chosen_id"), "place")
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(ngram_presence(text)).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"), pa.array(bits, pa.binary())], ["lang", "place", "presence"]
            )

    return (
        labelled.join(broadcast_if_small(chosen), F.col("doc_id") == F.col("chosen_id"))
        .select("lang", "place", "text")
        .mapInArrow(packed, "lang string, place int, presence binary")
    )


def train(docs: DataFrame) -> Model | None:
    """A model from the labelled documents; the driver receives the n-gram bits of the bounded sample."""
    sample = training_sample(docs).toPandas().sort_values(["lang", "place"])
    if sample.empty:
        return None
    bits = np.frombuffer(b"".join(sample["presence"]), np.uint8).reshape(len(sample), -1)
    return fit(np.unpackbits(bits, axis=1), sample["lang"].tolist())


def predictor(spark: SparkSession, model: Model | None):
    """A column function from text to ``language, score``."""
    known = spark.sparkContext.broadcast(model and tuple(model))

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, landmarks, coefficients = known.value or ([], None, None)
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for start in range(0, len(batch) if languages else 0, TEXTS_AT_ONCE):
                texts = batch.slice(start, TEXTS_AT_ONCE).to_pylist()
                lettered = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
                if not lettered:
                    continue
                vectors = normalised(np.stack([ngram_presence(texts[i]) for i in lettered]))
                margins = (vectors @ landmarks) @ coefficients
                best = margins.argmax(axis=1)
                for i, language, margin in zip(lettered, best, margins.max(axis=1)):
                    names[start + i] = languages[language]
                    scores[start + i] = min(max((float(margin) + 1) / 2, 0.0), 1.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    return predict


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Per document ``doc_id, lang_pred, score``; only the text is looked at."""
    predicted = docs.select("doc_id", predictor(docs.sparkSession, model)(F.col("text")).alias("p"))
    return predicted.select("doc_id", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of their id, which never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the corpus, learnt from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
