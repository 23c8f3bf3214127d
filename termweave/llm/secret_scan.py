"""Secret scans behind a trigram index.

Each rule is a regular expression. From its syntax a Boolean trigram query is derived: a list of
alternatives, each a set of trigrams that every match contains. The index posts, for those
trigrams, the documents whose lower-cased text holds them; intersecting the postings of an
alternative gives the candidates of a rule, and only candidates are verified by running the
expression. A rule without mandatory trigrams, such as a long run of hexadecimal digits, scans
every text.

Everything runs as built-in column functions. Spans are code-point offsets with exclusive ends,
leftmost and non-overlapping per rule. Null and empty texts have no spans. Candidates are found
per ``doc_id``, so rows that repeat a ``doc_id`` are verified against their own texts; rows with
a null ``doc_id`` are always verified.
"""

from __future__ import annotations

from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import documents, let, stored
from termweave.runtime import broadcast_if_small


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one group for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
    # Published formats of keys and tokens.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"(?:sk|rk)_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# Stands for text of unknown content between literals.
GAP = "\0"
MAX_ALTERNATIVES = 64


def literal_forms(parsed) -> list[str]:
    """The lower-cased texts a parsed expression can match, with ``GAP`` for unknown parts."""
    forms = [""]
    for operation, value in parsed:
        name = str(operation)
        if name == "LITERAL":
            options = [chr(value).lower()]
        elif name == "IN" and len(value) <= 5 and all(str(kind) == "LITERAL" for kind, _ in value):
            options = [chr(code).lower() for _, code in value]
        elif name == "SUBPATTERN":
            options = literal_forms(value[-1])
        elif name == "BRANCH":
            options = [form for branch in value[1] for form in literal_forms(branch)]
        elif name == "MAX_REPEAT":
            least, most, repeated = value
            inner = literal_forms(repeated)
            options = [""] + inner if (least, most) == (0, 1) else [GAP] if least == 0 else [f + GAP for f in inner]
        else:
            options = [GAP]
        options = options if len(forms) * len(options) <= MAX_ALTERNATIVES else [GAP]
        forms = [before + after for before in forms for after in options]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams: a match contains all of at least one. Empty when nothing is mandatory."""
    sets = {
        frozenset(run[i : i + 3] for run in form.split(GAP) for i in range(len(run) - 2))
        for form in literal_forms(regex_syntax.parse(pattern))
    }
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: one row per trigram and document that holds it."""
    held = let(
        F.lower("text"),
        lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(text, trigram)),
    )
    return docs.where("doc_id IS NOT NULL").select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per document the kinds of rules whose trigram query it satisfies: ``doc_id, kinds``."""
    alternatives = [
        (rule.kind, number, len(trigrams), trigram)
        for rule in rules
        for number, trigrams in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(trigrams)
    ]
    postings = trigram_postings(docs, sorted({row[-1] for row in alternatives}))
    # One row per trigram of the rules: a table of fixed size.
    wanted = docs.sparkSession.createDataFrame(alternatives, "kind string, number int, needed int, trigram string")
    # A repeated doc_id may post a trigram twice, so distinct trigrams count.
    complete = (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "number", "needed")
        .agg(F.size(F.collect_set("trigram")).alias("found"))
        .where("found = needed")
    )
    return complete.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


BLOCK = 256


def running_total(numbers: Column) -> Column:
    """Running totals of an array, summed in blocks so that long arrays stay near-linear."""

    def totals(part: Column, first: Column) -> Column:
        started = F.struct(first.cast("int").alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(
            part,
            started,
            lambda done, n: F.struct((done["sum"] + n).alias("sum"), F.concat(done["all"], F.array(done["sum"] + n)).alias("all")),
        )["all"]

    def blocks(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_numbers), F.lit(BLOCK))
        parts = F.transform(starts, lambda start: totals(F.slice(all_numbers, start, F.lit(BLOCK)), F.lit(0)))
        return let(
            parts,
            lambda own: let(
                totals(F.transform(own, lambda part: F.element_at(part, -1)), F.lit(0)),
                lambda ends: F.flatten(
                    F.transform(own, lambda part, i: F.transform(part, lambda n: n + F.coalesce(F.get(ends, i - 1), F.lit(0))))
                ),
            ),
        )

    return let(numbers, lambda n: F.when(F.size(n) <= BLOCK, totals(n, F.lit(0))).otherwise(blocks(n)))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """The spans of one rule in a text, as an array of ``start, order, finish, kind``.

    The text between matches and the matches themselves alternate, so offsets are running
    totals of their lengths.
    """
    pattern = F.lit(rule.pattern)

    def located(matches: Column) -> Column:
        between = F.split(text, rule.pattern)
        lengths = let(
            between, lambda gaps: F.transform(matches, lambda m, i: F.char_length(m) + F.char_length(F.get(gaps, i)))
        )
        deciding = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
        spans = let(
            running_total(lengths),
            lambda ends: let(
                deciding,
                lambda values: F.transform(
                    matches,
                    lambda m, i: F.struct(
                        (F.get(ends, i) - F.char_length(m)).alias("start"),
                        F.lit(order).alias("order"),
                        F.get(ends, i).alias("finish"),
                        F.lit(rule.kind).alias("kind"),
                        (F.char_length(F.get(values, i)) >= rule.least).alias("counts"),
                    ),
                ),
            ),
        )
        return F.filter(spans, lambda span: span["counts"])

    matches = let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda found: F.when(F.exists(found, lambda m: F.char_length(m) >= rule.least), located(found)),
    )
    return F.coalesce(matches, F.array().cast("array<struct<start:int,order:int,finish:int,kind:string,counts:boolean>>"))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the spans of all rules, ordered by start and then by rule: ``doc_id, spans``."""
    texts = docs.select("doc_id", "text")
    found = stored(candidates(texts, rules).withColumnRenamed("doc_id", "candidate_id"), "secret_candidates")
    # Few documents are candidates; texts are shuffled only where these are too many to broadcast.
    joined = texts.join(broadcast_if_small(found), F.col("doc_id") == F.col("candidate_id"), "left")

    def verified(rule: Rule, order: int) -> Column:
        spans = spans_of(F.coalesce("text", F.lit("")), rule, order)
        if not trigram_query(rule.pattern):
            return spans
        return F.when(F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull(), spans)

    parts = F.array_compact(F.array(*(verified(rule, order) for order, rule in enumerate(rules))))
    return joined.select("doc_id", F.sort_array(F.flatten(parts)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["finish"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    base = [rule.kind for rule in RULES[:3]]
    scanned = scan(documents(spark, tables_dir))
    of_kind = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return scanned.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(described(of_kind(*base)), 256).alias("base_sha256"),
        described(F.col("spans")).alias("spans"),
    )

