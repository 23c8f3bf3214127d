"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression, so the whole judgement of a document is a
projection over its text: no user functions and no shuffle. A rule bounds one measure; a
document is kept when it passes every rule. A null or empty text has no words and is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import WORD_BREAKS, documents, let, without, words_of

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French and Spanish, German, Italian and Portuguese, Dutch,
# the Nordic languages, Polish and Czech, Romanian, Hungarian, Turkish, Indonesian and Vietnamese.
STOP_WORDS = tuple(
    "the be to of and that have with in is it for was on are as at by "
    "la le de que et les des un une en est el los y o "
    "der die das und ist zu den mit von ein eine auf für "
    "di il che è per non del della sono os um uma não com para "
    "het een van dat niet zijn "
    "och att som på av för og er ikke til ja oli että "
    "w na się nie że jest v se že je "
    "și din cu este a az és egy hogy nem ve bir bu için "
    "yang dan dengan untuk dari của và là không cho".split()
)
# A text with more bytes per character is written in another script, for which no words are given.
LATIN_BYTES_PER_CHAR = 1.5


def stop_forms(stop_words: tuple[str, ...]) -> list[str]:
    """The words as they stand in a text: also capitalised, and before a punctuation mark."""
    return [form + mark for word in stop_words for form in (word, word.capitalize()) for mark in ("", *".,;:")]


class Rule(NamedTuple):
    """Bounds, both inclusive, of one measure; ``None`` leaves a side open."""

    measure: str
    least: float | None
    most: float | None


MIN_WORDS = 50
RULES = (
    # length
    Rule("n_words", MIN_WORDS, None),
    Rule("chars_per_word", 3.0, 10.0),
    # symbols, stop words and repetition, per word
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.05, None),
    Rule("repeat_word_ratio", None, 0.5),
    # repeated lines among the lines that have a word
    Rule("dup_line_ratio", None, 0.4),
)


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash, within one text only. Sorting brings equal windows
    together, so the work stays near-linear for very long texts.
    """

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, k: F.coalesce(F.get(ordered, k + 1)["window"] == x["window"], F.lit(False))
            | F.coalesce(F.get(ordered, k - 1)["window"] == x["window"], F.lit(False)),
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
        )

    def count(windows: Column) -> Column:
        # Most texts repeat no window; a distinct count spares them the sort.
        placed = F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(F.sort_array(placed), covered))

    hashes = F.transform(
        F.slice(words, F.lit(1), F.size(words) - 2),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 3, 0).otherwise(let(hashes, count))


def measures(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """All measures of a text as one struct."""
    filled, forms = F.coalesce(text, F.lit("")), stop_forms(stop_words)

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.filter(words, lambda word: word.isin(*forms))).cast("long").alias("n_stop_words"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
        )

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(filled, "\n"), lambda line: without(line, WORD_BREAKS) != "")
    return F.struct(
        let(words_of(filled), counted).alias("words"),
        let(lines, line_counts).alias("lines"),
        (F.octet_length(filled) <= LATIN_BYTES_PER_CHAR * F.char_length(filled)).alias("latin"),
        F.char_length(without(filled, WORD_BREAKS)).cast("long").alias("word_chars"),
        (F.char_length(filled) - F.char_length(without(filled, SYMBOLS))).cast("long").alias("n_symbols"),
    )


def ratios(measured: Column) -> dict[str, Column]:
    """The measures that rules may bound, by name; ratios of a text without words are 0.

    The share of stop words is null for other scripts than Latin.
    """
    n_words = measured["words"]["n_words"]
    per_word = lambda count: F.coalesce(F.try_divide(count, n_words), F.lit(0.0))
    return {
        "n_words": n_words,
        "chars_per_word": per_word(measured["word_chars"]),
        "symbol_ratio": per_word(measured["n_symbols"]),
        "stop_word_ratio": F.when(measured["latin"], per_word(measured["words"]["n_stop_words"])),
        "repeat_word_ratio": per_word(measured["words"]["n_repeat_words"]),
        "dup_line_ratio": F.coalesce(F.try_divide(measured["lines"]["n_dup_lines"], measured["lines"]["n_lines"]), F.lit(0.0)),
    }


def passes(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one Boolean expression; a rule does not judge texts that lack its measure."""
    by_name = ratios(measured)
    bounds = [by_name[r.measure] >= r.least for r in rules if r.least is not None]
    bounds += [by_name[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(and_, (F.coalesce(bound, F.lit(True)) for bound in bounds), F.lit(True))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Per document its measures, ``base_failed`` (too short, or mostly repetition) and ``kept``.

    For texts in a language that ``STOP_WORDS`` does not cover, give its frequent words.
    """
    measured = docs.select("doc_id", measures(F.col("text"), stop_words).alias("m"))
    words = F.col("m.words.n_words")
    base_failed = (words < MIN_WORDS) | (100 * F.col("m.words.n_repeat_words") > 50 * words)
    return measured.select(
        "doc_id",
        words.alias("n_words"),
        F.col("m.word_chars"),
        F.col("m.n_symbols"),
        F.col("m.lines.n_dup_lines"),
        F.col("m.words.n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & passes(F.col("m"), rules)).alias("kept"),
        *(ratio.cast("double").alias(name) for name, ratio in ratios(F.col("m")).items() if name != "n_words"),
    )


def drop_rejected(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: tuple[str, ...] = STOP_WORDS
) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    measured = docs.withColumn("__measures", measures(F.col("text"), stop_words))
    return measured.where(passes(F.col("__measures"), rules)).drop("__measures")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality judgement of every document of the corpus."""
    return judge(documents(spark, tables_dir))
