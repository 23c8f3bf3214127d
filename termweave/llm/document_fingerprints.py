"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on. Where a phrase begins
depends only on the few symbols around it, never on its place in the text, so equal passages are
cut alike wherever they stand and share the names of all phrases but those at their ends.

One level of parsing:

* A run of one symbol becomes a single symbol, so that neighbours always differ.
* Deterministic coin tossing: a symbol's label is the place and value of the lowest bit in which
  it differs from the symbol before it. Labels of neighbours differ again, and after four tosses
  at most six different labels are left.
* A phrase starts at every label that is larger than both its neighbours, hence after 2 to 11
  symbols. Its name is a hash of its symbols.

Phrases of the second to fourth level are on average 7, 17 and 41 bytes long. A fingerprint holds, for
each of these levels, the smallest hashes of the phrase names; the share of them that two
fingerprints have in common estimates how much text the documents share.

Texts are parsed whole, in pieces of ``PIECE_BYTES`` so that memory stays bounded. Only the
phrases at the border of two pieces depend on its place. Equal texts have equal fingerprints. A
null text counts as empty; an empty text has an empty fingerprint, which is only like itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from termweave.llm.near_duplicates import BASE, BYTE_CODES, mixed

LEVELS = (2, 3, 4)
COORDINATES = 32  # for each level, one byte each
PIECE_BYTES = 1 << 20
TOSSES = 4

MULTIPLIERS = np.random.default_rng(20_270_109).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = np.full(64, BASE, np.uint64)
FACTORS[0] = 1
FACTORS = np.multiply.accumulate(FACTORS)


def without_runs(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of equal symbols as one symbol that tells its length, and where pieces start now."""
    new = np.ones(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=new[1:])
    new[starts] = True
    places = np.flatnonzero(new)
    if len(places) == len(symbols):
        return symbols, starts
    lengths = np.diff(places, append=len(symbols)).astype(np.uint64)
    kept = symbols[places]
    return np.where(lengths > 1, mixed(kept + lengths), kept), np.searchsorted(places, starts)


def coin_toss(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Twice the lowest bit that differs from the previous symbol, plus the value of that bit."""
    differing = np.empty_like(symbols)
    np.bitwise_xor(symbols[1:], symbols[:-1], out=differing[1:])
    differing[starts] = 1
    one = symbols.dtype.type(1)
    place = np.bitwise_count(~differing & (differing - one))
    return (place << np.uint8(1)) | ((symbols >> place) & one).astype(np.uint8)


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of all pieces, and where each piece starts among them."""
    symbols, starts = without_runs(symbols, starts)
    labels = symbols
    for _ in range(TOSSES):
        labels = coin_toss(labels, starts)
    peak = np.ones(len(labels), bool)
    np.greater(labels[1:], labels[:-1], out=peak[1:])
    peak[:-1] &= labels[:-1] > labels[1:]
    # The last symbol of a piece has no neighbour to exceed; it stays in the phrase before it.
    peak[starts[1:] - 1] = peak[-1] = False
    peak[starts] = True
    places = np.flatnonzero(peak)
    within = np.arange(len(symbols)) - np.repeat(places, np.diff(places, append=len(symbols)))
    names = mixed(np.add.reduceat(symbols * FACTORS[within], places))
    return names, np.searchsorted(places, starts)


def sketches(pieces: list[np.ndarray]) -> np.ndarray:
    """The smallest phrase hashes of every piece: pieces by levels by coordinates."""
    starts = np.cumsum([0] + [len(piece) for piece in pieces[:-1]])
    symbols = BYTE_CODES[np.concatenate(pieces)]
    found = []
    for level in range(1, max(LEVELS) + 1):
        symbols, starts = phrases(symbols, starts)
        if level in LEVELS:
            found.append(np.stack([np.minimum.reduceat(symbols * factor, starts) for factor in MULTIPLIERS], axis=1))
    return np.stack(found, axis=1)


def sketched(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sketches of pieces of the texts, many short pieces or one long at a time: ``text numbers, sketches``."""
    numbers, pieces, held = [], [], 0
    for number, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else ()
        for start in range(0, len(data), PIECE_BYTES):
            piece = data[start : start + PIECE_BYTES]
            if held + len(piece) > PIECE_BYTES:
                yield np.array(numbers), sketches(pieces)
                numbers, pieces, held = [], [], 0
            numbers.append(number)
            pieces.append(piece)
            held += len(piece)
    if pieces:
        yield np.array(numbers), sketches(pieces)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: two hexadecimal digits for each level and coordinate."""
    smallest = np.full((len(texts), len(LEVELS), COORDINATES), np.iinfo(np.uint64).max)
    filled = np.zeros(len(texts), bool)
    for numbers, found in sketched(texts):
        np.minimum.at(smallest, numbers, found)
        filled[numbers] = True
    # The middle bits: the smallest numbers agree in their highest, and odd factors keep the lowest.
    digits = (smallest >> np.uint64(24)).astype(np.uint8)
    return pa.array([row.tobytes().hex() if full else "" for row, full in zip(digits, filled)], pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike two fingerprints are: 1 for equal ones, near 0 for unrelated texts; null counts as empty."""
    size = len(LEVELS) * COORDINATES
    blank = {0: "0" * 2 * size, 1: "f" * 2 * size}

    def numbers(column: pa.Array, side: int) -> np.ndarray:
        text = "".join(value or blank[side] for value in column.to_pylist())
        return np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, size)

    shared = (numbers(left, 0) == numbers(right, 1)).mean(axis=1)
    both_empty = np.array([not a and not b for a, b in zip(left.to_pylist(), right.to_pylist())], bool)
    return pa.array(np.where(both_empty, 1.0, shared))
