"""MinHash near-duplicates by an inverted join on signature coordinates.

A document is the set of its distinct word shingles, after lower-casing A-Z. Documents with equal
sets are one node from the start. Each set gets a signature of ``COORDINATES`` minimum hashes, and
every (coordinate, value) is a posting list of documents. Two sets of similarity 0.8 agree in
about 26 of 32 coordinates and in fewer than ``MATCHES`` with a probability below one in a million.

* Values that occur once are skipped: they cannot match anything.
* Of its other values a document posts only a prefix of the rarest. Two documents that agree in
  ``MATCHES`` values meet in at least one such list, while very common values are rarely posted.
* Within a list, documents already connected are skipped, so a list of n near copies yields at
  most n - 1 pairs. Long lists are cut into blocks, and every two blocks are compared in a task.

What the signatures connect are clusters to verify: there the full shingle sets decide which
documents are linked, in the same block-wise manner. Chains of links form the final groups.

Texts without words are linked with nothing, and so are rows without a ``doc_id``. Rows that
share a ``doc_id`` count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import documents, stored
from termweave.llm.components import connected_components
from termweave.runtime import broadcast_if_small

COORDINATES, MATCHES = 32, 14
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
# Documents of one block: of signatures, and of full texts.
SIGNATURE_BLOCK, TEXT_BLOCK = 2048, 512

RANDOM = np.random.default_rng(20_240_229)
MULTIPLIERS = RANDOM.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BREAK_BYTES = [9, 10, 11, 12, 13, 32]
# A random number for each byte, the same for upper-case and lower-case letters.
BYTE_CODES = RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_BREAK = np.isin(np.arange(256), BREAK_BYTES)
BASE = 0x9E3779B97F4A7C13
INVERSE_BASE = pow(BASE, -1, 2**64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def reserve(self, length: int) -> None:
        if length > len(self.powers):
            size = 2 * length
            for name, base in (("powers", BASE), ("inverses", INVERSE_BASE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def word_hashes(self, text: bytes) -> np.ndarray:
        """One hash per word: a polynomial of its bytes, shifted to start at power zero."""
        data = np.frombuffer(text, np.uint8)
        inside = ~IS_BREAK[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if not len(edges):
            return np.empty(0, np.uint64)
        self.reserve(len(data))
        terms = BYTE_CODES[data] * self.powers[: len(data)]
        terms[~inside] = 0
        starts = edges[::2]
        return mixed(np.add.reduceat(terms, starts) * self.inverses[starts])

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.word_hashes((text or "").encode())
        size = min(self.words, len(words))
        if not size:
            return words
        # Shorter sequences than a shingle are hashed whole, apart from all full shingles.
        hashes = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            hashes = mixed(hashes * np.uint64(BASE) + words[i : len(words) - size + 1 + i])
        return np.unique(hashes)


def signature_of(hashes: np.ndarray) -> np.ndarray:
    parts = [
        (hashes[None, start : start + 4096] * MULTIPLIERS[:, None]).min(axis=1) for start in range(0, len(hashes), 4096)
    ]
    return np.minimum.reduce(parts).view(np.int64)


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, signature array<long>"


def sketcher(shingle_words: int) -> Callable:
    """Maps ``doc_id, text`` to the size, identity and signature of each shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(shingle_words)
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py())
                sizes.append(len(hashes))
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                signatures.append(signature_of(hashes) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return sketch


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``cell``, cut so that no cell is divided."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cells = table["cell"].to_numpy()
        last = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest


def star_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs (first, member) for everything that chains of similar members connect.

    ``similar(i, others)`` says which of the others are similar to i. A member is compared only
    with those not connected yet, which leaves little to do in groups of near copies.
    """
    waiting, links = np.arange(count), []
    while len(waiting) > 1:
        first, waiting = int(waiting[0]), waiting[1:]
        queue = [first]
        while queue and len(waiting):
            linked = similar(queue.pop(), waiting)
            found = waiting[linked].tolist()
            links += [(first, member) for member in found]
            queue += found
            waiting = waiting[~linked]
    return links


def linker(comparer: Callable[[pa.Table], Callable[[int, int], Callable]]) -> Callable:
    """Maps rows sorted by ``cell, id`` to the star links within each cell.

    ``comparer`` prepares a table of whole cells; its result gives, for a range of rows, the
    ``similar`` function of :func:`star_links`.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
            bounds = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1))
            compare = comparer(table)
            pairs = [
                (start + a, start + b)
                for start, end in zip(bounds[:-1], bounds[1:])
                if end - start > 1
                for a, b in star_links(end - start, compare(start, end))
            ]
            found = ids[np.array(pairs, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return link


def by_signature(table: pa.Table) -> Callable:
    """Members are similar when enough signature coordinates agree."""
    signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)

    def of_cell(start: int, end: int) -> Callable:
        own = signatures[start:end]
        return lambda i, others: (own[others] == own[i]).sum(axis=1) >= MATCHES

    return of_cell


def by_shingles(shingle_words: int, percent: int) -> Callable:
    """Members are similar when their full shingle sets are."""

    def compare(table: pa.Table) -> Callable:
        shingles, texts = Shingler(shingle_words), table["text"]

        def of_cell(start: int, end: int) -> Callable:
            sets = [shingles(texts[row].as_py()) for row in range(start, end)]
            sizes = np.array([len(s) for s in sets])
            _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
            sets = np.split(numbered, np.cumsum(sizes)[:-1])
            marked = np.zeros(numbered.max() + 1, bool)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                marked[sets[i]] = True
                held = marked[np.concatenate([sets[o] for o in others])]
                common = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                marked[sets[i]] = False
                return 100 * common >= percent * (sizes[i] + sizes[others] - common)

            return similar

        return of_cell

    return compare


def in_cells(rows: DataFrame, group: str, size: Column, block: int) -> DataFrame:
    """Adds ``cell``: rows of one group meet in a cell, or for large groups in one of several.

    A group of up to ``block`` rows is one cell. A larger group is dealt into blocks, and each
    two blocks form a cell, so every two rows of a group meet while tasks stay bounded.
    """
    blocks = F.ceil(size / F.lit(block)).cast("int")
    dealt = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    others = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return others.withColumn("cell", cell).drop("blocks", "block", "other", group)


def links_in(cells: DataFrame, link: Callable) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(link, "a long, b long")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """Groups of shingle sets connected by similar signatures: ``id, component``.

    ``sets`` has one row per distinct set: ``id, signature``.
    """
    values = sets.select("id", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("documents", "value")))
    posted = (
        values.join(shared, "value")
        .groupBy("id")
        .agg(rarest_first.alias("values"))
        .where(F.size("values") >= MATCHES)
        .select("id", F.explode(F.slice("values", F.lit(1), F.size("values") - (MATCHES - 1))).alias("posting"))
        .select("id", "posting.*")
        .join(sets, "id")
    )
    cells = in_cells(posted, "value", F.col("documents"), SIGNATURE_BLOCK).select("cell", "id", "signature")
    return connected_components(links_in(cells, linker(by_signature)))


def verified_links(texts: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links within candidate clusters that the full shingle sets confirm."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    sized = stored(clusters.join(sizes, "component"), "clusters")
    members = texts.select(F.col("doc_id").alias("id"), "text").join(broadcast_if_small(sized), "id")
    cells = in_cells(members, "component", F.col("members"), TEXT_BLOCK).select("cell", "id", "text")
    return links_in(cells, linker(by_shingles(shingle_words, percent)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Per document its group of near-duplicates: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their common shingles make up ``similar_percent`` of their
    joint shingles. ``component_id`` is the smallest ``doc_id`` reachable over links, and that
    document stays.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(sketcher(shingle_words), SKETCH_SCHEMA), "sketches")
    equal_sets = stored(
        sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")),
        "shingle_sets",
    )
    clusters = candidate_clusters(equal_sets.select("id", "signature"))
    groups = connected_components(verified_links(texts, clusters, shingle_words, similar_percent))
    # Only sets with copies or links need to be looked up; all other documents stand alone.
    grouped = (
        equal_sets.join(groups, "id", "left")
        .select("set_key", "copies", "id", F.coalesce("component", "id").alias("component"))
        .where("copies > 1 OR component != id")
        .select("set_key", "component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(grouped, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    kept = near_duplicates(docs, shingle_words, similar_percent).where("kept").select(F.col("doc_id").alias("__kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["__kept_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus over two-word shingles."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=2)
