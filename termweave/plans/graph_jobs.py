"""Graph jobs over a tables folder: clean, link, store the edges, nest, answer.

Each public function takes ``(spark, tables_dir)`` plus optional parameters and returns a
DataFrame. The flat edge table is built once per session and tables folder by
:func:`mention_edges_job`, written under the session's checkpoint folder, and every graph
question reads that stored table instead of re-running the matching.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave import runtime, schemas
from termweave.operators import classification, cleaning, graph, journals, longest_matches, matching, spelling
from termweave.plans import inputs
from termweave.sources import graph_json, tables, text_files

EDGE_INPUTS = ("drugs", *tables.PUBLICATION_TABLES)

# Per application and tables folder: the stored edge table and the version of its inputs.
_stored_edges: dict[tuple[str, str], tuple[str, tuple]] = {}
_stored_edges_lock = threading.Lock()


def save_mode(replace: bool) -> str:
    """``overwrite`` only when the caller asks to replace what is at the path; otherwise fail if it exists."""
    return "overwrite" if replace else "errorifexists"


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table.

    An existing table at ``path`` is replaced only with ``replace=True``.
    """
    df.write.mode(save_mode(replace)).parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- cleaned inputs


def clean_articles_job(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Clean both article feeds, unite them by name and store the article table."""
    articles = inputs.cleaned_articles(
        inputs.articles_csv(spark, tables_dir), inputs.articles_json(spark, tables_dir)
    )
    return write_table(articles, out or runtime.scratch_path(spark, "articles"), replace)


def clean_trials_job(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Normalise the trial export's names and dates and store the cleaned trial table."""
    cleaned = cleaning.clean_trials(inputs.trials(spark, tables_dir))
    return write_table(cleaned, out or runtime.scratch_path(spark, "trials"), replace)


def cleaned_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles and trials aligned to ``title, journal, date, type`` (lazy)."""
    articles = inputs.cleaned_articles(
        inputs.articles_csv(spark, tables_dir), inputs.articles_json(spark, tables_dir)
    )
    trials = cleaning.clean_trials(inputs.trials(spark, tables_dir))
    return inputs.aligned_publications(articles, trials)


# ---------------------------------------------------------------- the edge table


def build_mention_edges(spark: SparkSession, tables_dir: str, strategy: str = "qgram") -> DataFrame:
    """The flat edges of all cleaned publications (lazy)."""
    return matching.mention_edges(
        cleaned_publications(spark, tables_dir), inputs.drugs(spark, tables_dir), strategy=strategy
    )


def input_version(spark: SparkSession, tables_dir: str) -> tuple:
    """Path, size and modification time of every file the edges are built from."""
    return tuple(tables.file_versions(spark, tables.table_path(tables_dir, name)) for name in EDGE_INPUTS)


def mention_edges_job(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Build and store the flat mention table; returns the stored table.

    The stored table becomes the one later graph questions on ``tables_dir`` read in this
    session, so the matching runs once.
    """
    path = out or runtime.scratch_path(spark, "edges")
    version = input_version(spark, tables_dir)
    with _stored_edges_lock:
        # Whatever was known at this path is about to be another table.
        for key in [key for key, (known, _) in _stored_edges.items() if known.rstrip("/") == path.rstrip("/")]:
            del _stored_edges[key]
    stored = write_table(build_mention_edges(spark, tables_dir), path, replace)
    with _stored_edges_lock:
        _stored_edges[(spark.sparkContext.applicationId, tables_dir)] = (path, version)
    return stored


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored edge table of ``tables_dir``, built on first use and again when an input table changed."""
    with _stored_edges_lock:
        path, version = _stored_edges.get((spark.sparkContext.applicationId, tables_dir), (None, None))
    if path is None or version != input_version(spark, tables_dir):
        return mention_edges_job(spark, tables_dir)
    return spark.read.parquet(path)


def resolve_anchor(edges: DataFrame, anchor: str | None) -> str | None:
    return journals.default_anchor(edges) if anchor is None else anchor


def about_anchor(question: Callable[[DataFrame, str], DataFrame], edges: DataFrame, anchor: str | None) -> DataFrame:
    """The answer for the given or default anchor; no rows when no term qualifies as default."""
    anchor = resolve_anchor(edges, anchor)
    return question(edges, anchor) if anchor is not None else question(edges, "").where(F.lit(False))


# ---------------------------------------------------------------- graph


def mention_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article edges only: cleaned articles linked to dictionary terms."""
    articles = inputs.cleaned_articles(
        inputs.articles_csv(spark, tables_dir), inputs.articles_json(spark, tables_dir)
    )
    return matching.mention_join(articles, inputs.drugs(spark, tables_dir))


def mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.mention_graph(stored_edges(spark, tables_dir))


def collect_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.collect_article_mentions(stored_edges(spark, tables_dir))


def flatten_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.flatten_mentions(mention_graph(spark, tables_dir))


def graph_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_json.graph_to_json(mention_graph(spark, tables_dir))


def graph_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_json.graph_from_json(graph_to_json(spark, tables_dir))


def sink_graph_json(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Write the graph as JSON Lines and read it back under the graph schema.

    Without ``out`` the graph goes to a fresh folder, written twice: the second write
    replaces the first, as a rerun of an export does, and the read shows no row twice.
    """
    graph = mention_graph(spark, tables_dir)
    if out is None:
        out = runtime.scratch_path(spark, "graph")
        graph_json.write_graph_json(graph, out)
        replace = True
    graph_json.write_graph_json(graph, out, replace)
    return graph_json.read_graph_json(spark, out)


# ---------------------------------------------------------------- questions


def top_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.top_journal(stored_edges(spark, tables_dir))


def count_distinct_per_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.count_distinct_per_journal(stored_edges(spark, tables_dir))


def top_k_groups(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return journals.top_k_groups(journals.count_distinct_per_journal(stored_edges(spark, tables_dir)), k)


def journal_ranking_job(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Rank every journal by distinct drugs and store the ranking as a JSON folder (``replace`` to rerun into it)."""
    path = out or runtime.scratch_path(spark, "journal_ranking")
    ranking = journals.journal_ranking(stored_edges(spark, tables_dir))
    ranking.write.mode(save_mode(replace)).option("ignoreNullFields", "false").json(path)
    return spark.read.schema("journal STRING, n_drugs BIGINT, rank INT").json(path)


def distinct_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.distinct_drugs(stored_edges(spark, tables_dir))


def filter_mentions(spark: SparkSession, tables_dir: str, anchor: str | None = None) -> DataFrame:
    edges = stored_edges(spark, tables_dir)
    anchor = resolve_anchor(edges, anchor)
    if anchor is None:  # no term qualifies as default, so none is left out
        return edges.where(F.col("type") == schemas.ARTICLE_TYPE)
    return journals.filter_mentions(edges, anchor)


def journal_self_join(spark: SparkSession, tables_dir: str, anchor: str | None = None) -> DataFrame:
    edges = stored_edges(spark, tables_dir)
    return about_anchor(journals.journal_self_join, edges, anchor)


def co_mentioned_drugs(spark: SparkSession, tables_dir: str, anchor: str | None = None) -> DataFrame:
    edges = stored_edges(spark, tables_dir)
    return about_anchor(journals.co_mentioned_drugs, edges, anchor)


def strict_co_mentioned_drugs(spark: SparkSession, tables_dir: str, anchor: str | None = None) -> DataFrame:
    edges = stored_edges(spark, tables_dir)
    return about_anchor(journals.strict_co_mentioned_drugs, edges, anchor)


def sql_over_mentions(spark: SparkSession, tables_dir: str, source_type: str = schemas.ARTICLE_TYPE) -> DataFrame:
    """Register the edges as the view ``drugs_journals`` and select one type with a bound parameter."""
    stored_edges(spark, tables_dir).createOrReplaceTempView("drugs_journals")
    return spark.sql(
        "SELECT drug, journal, date, type, title FROM drugs_journals WHERE type = :type",
        args={"type": source_type},
    )


def journal_drug_matrix_export(
    spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write each journal with its drugs and mention counts as JSON Lines, nulls kept; returns the stored rows.

    A rerun into the same ``out`` replaces the folder with ``replace=True`` and fails otherwise.
    """
    path = out or runtime.scratch_path(spark, "journal_drugs")
    lists = journals.drugs_by_journal(stored_edges(spark, tables_dir))
    lists.write.mode(save_mode(replace)).option("ignoreNullFields", "false").json(path)
    return spark.read.schema(lists.schema).json(path)


def drug_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.drug_mention_counts(stored_edges(spark, tables_dir))


def drug_pair_shared_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.drug_pair_shared_journals(stored_edges(spark, tables_dir))


def top_drugs_per_journal(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return journals.top_drugs_per_journal(stored_edges(spark, tables_dir), k)


def first_mention_per_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.first_mention_per_drug(stored_edges(spark, tables_dir))


def drug_mentions_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.drug_mentions_per_year(stored_edges(spark, tables_dir))


def longest_term_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where terms and names derived from them really stand in titles: the longest that do not overlap."""
    dictionaries = inputs.drugs(spark, tables_dir), inputs.drug_derivatives(spark, tables_dir)
    return longest_matches.longest_term_mentions(cleaned_publications(spark, tables_dir), *dictionaries)


def unmatched_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journals.unmatched_terms(inputs.drugs(spark, tables_dir), stored_edges(spark, tables_dir))


# Partition value standing for an empty date text; a null date goes to the default partition.
EMPTY_DATE_PARTITION = "(empty)"

# Stored layout: the edge columns plus the partition key, all text, so no value is re-typed.
PARTITIONED_EDGES = T.StructType([*schemas.EDGES.fields, T.StructField("date_part", schemas.S)])


def date_partition_key(date: F.Column | str = "date") -> F.Column:
    """Partition key of a date text: the text itself, with the empty text kept apart from null."""
    c = F.col(date) if isinstance(date, str) else date
    return F.when(c == F.lit(""), F.lit(EMPTY_DATE_PARTITION)).otherwise(c)


def partitioned_edge_table(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Store the edges partitioned by date, sorted within files by drug then journal.

    The ``date`` text as stored in the edges stays inside the files, so every value round-trips unchanged,
    while the partition key (``date_part``) keeps null and empty dates in partitions of their
    own. Range partitioning on (key, drug, journal) samples the data first, so one very
    common date is split over several balanced tasks instead of one.
    """
    path = out or runtime.scratch_path(spark, "edges_by_date")
    edges = stored_edges(spark, tables_dir).withColumn("date_part", date_partition_key("date"))
    # An explicit task count: left to adaptive coalescing, a small table would be written by
    # one or two tasks, each creating thousands of date folders one after another.
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        edges.repartitionByRange(tasks, "date_part", "drug", "journal")
        .sortWithinPartitions("date_part", "drug", "journal")
        .write.mode(save_mode(replace))
        .partitionBy("date_part")
        .parquet(path)
    )
    return read_partitioned_edges(spark, path)


def read_partitioned_edges(spark: SparkSession, path: str, dates: list[str | None] | None = None) -> DataFrame:
    """Read a date-partitioned edge table, optionally only the edges dated one of ``dates``.

    The filter on the partition key prunes folders; the filter on ``date`` keeps it exact.
    """
    stored = spark.read.schema(PARTITIONED_EDGES).parquet(path)
    if dates is not None:
        texts = [d for d in dates if d is not None]
        keys = [EMPTY_DATE_PARTITION if d == "" else d for d in texts]
        wanted = F.col("date_part").isin(keys) & F.col("date").isin(texts)
        if None in dates:
            wanted = F.coalesce(wanted, F.lit(False)) | (F.col("date_part").isNull() & F.col("date").isNull())
        stored = stored.where(wanted)
    return stored.select("drug", "journal", "date", "type", "title")


# ---------------------------------------------------------------- the whole graph job


@dataclass(frozen=True)
class GraphJobResult:
    """What the graph job produced: the stored graph and both answers, all read from storage."""

    edges: DataFrame
    graph: DataFrame
    top_journal: DataFrame
    co_mentioned_drugs: DataFrame
    anchor: str | None


def run_graph_job(
    spark: SparkSession,
    drugs: DataFrame,
    articles_csv: DataFrame,
    articles_json: DataFrame,
    trials: DataFrame,
    out: str,
    anchor: str | None = None,
    replace: bool = False,
) -> GraphJobResult:
    """Clean the four raw tables, link terms to titles once, write the graph, answer both questions.

    Under ``out``: ``edges`` (Parquet), ``graph`` (JSON Lines packed with gzip, null fields kept) and
    ``answers/top_journal`` and ``answers/co_mentioned_drugs`` (JSON). A rerun with
    ``replace=True`` replaces every folder. The article feeds are united by column name.
    """
    articles = inputs.cleaned_articles(articles_csv, articles_json)
    publications = inputs.aligned_publications(articles, cleaning.clean_trials(trials))
    edges = write_table(
        matching.mention_edges(publications, cleaning.clean_drugs(drugs)), f"{out}/edges", replace
    )
    graph_json.write_graph_json(graph.mention_graph(edges), f"{out}/graph", replace)
    anchor = resolve_anchor(edges, anchor)
    top = journals.top_journal(edges)
    co = journals.co_mentioned_drugs(edges, anchor) if anchor is not None else edges.limit(0).select(
        F.col("drug").alias("drugs_in_same_journals")
    )
    top.write.mode(save_mode(replace)).option("ignoreNullFields", "false").json(f"{out}/answers/top_journal")
    co.write.mode(save_mode(replace)).json(f"{out}/answers/co_mentioned_drugs")
    return GraphJobResult(
        edges=edges,
        graph=graph_json.read_graph_json(spark, f"{out}/graph"),
        top_journal=spark.read.schema("journal_with_most_drugs STRING").json(f"{out}/answers/top_journal"),
        co_mentioned_drugs=spark.read.schema("drugs_in_same_journals STRING").json(
            f"{out}/answers/co_mentioned_drugs"
        ),
        anchor=anchor,
    )


def graph_job_from_text_files(
    spark: SparkSession,
    drugs_csv: str,
    articles_csv: str,
    articles_json: str,
    trials_csv: str,
    out: str,
    anchor: str | None = None,
    replace: bool = False,
    json_encoding: str | None = None,
) -> GraphJobResult:
    """:func:`run_graph_job` over delivered files: CSV dictionary, CSV and JSON-array articles, CSV trials.

    ``json_encoding`` spares reading the JSON files again for each id, if numeric ids are whole numbers.
    """
    return run_graph_job(
        spark,
        text_files.read_csv_text(spark, drugs_csv, schemas.DRUGS.fieldNames()),
        text_files.read_csv_text(spark, articles_csv, schemas.ARTICLES.fieldNames()),
        text_files.read_json_arrays(spark, articles_json, schemas.ARTICLES, encoding=json_encoding),
        text_files.read_csv_text(spark, trials_csv, inputs.TRIALS_RAW.fieldNames()),
        out,
        anchor,
        replace,
    )


def files_to_graph(
    spark: SparkSession, tables_dir: str, out: str | None = None, anchor: str | None = None, replace: bool = False
) -> DataFrame:
    """The whole graph job over the stored raw tables, read under all-text schemas; returns the written graph.

    A rerun into the same ``out`` replaces its folders with ``replace=True`` and fails otherwise.
    """
    result = run_graph_job(
        spark,
        inputs.drugs(spark, tables_dir),
        inputs.articles_csv(spark, tables_dir),
        inputs.articles_json(spark, tables_dir),
        inputs.trials(spark, tables_dir),
        out or runtime.scratch_path(spark, "graph_job"),
        anchor,
        replace,
    )
    return result.graph


# ---------------------------------------------------------------- per-publication questions


def matched_publications(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned publications with a row id, and their edges carrying that id."""
    pubs = cleaned_publications(spark, tables_dir).withColumn("pub_id", F.monotonically_increasing_id())
    edges = matching.match_terms(pubs, inputs.drugs(spark, tables_dir))
    return pubs, edges


def mention_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: cleaned publications, those matching at least one term, and edges."""
    pubs, edges = matched_publications(spark, tables_dir)
    totals = pubs.groupBy("type").agg(F.count(F.lit(1)).alias("n_publications"))
    matched = edges.groupBy("type").agg(
        F.count_distinct("pub_id").alias("n_with_mention"), F.count(F.lit(1)).alias("n_edges")
    )
    return totals.join(matched, "type", "left").select(
        "type",
        "n_publications",
        F.coalesce("n_with_mention", F.lit(0)).alias("n_with_mention"),
        F.coalesce("n_edges", F.lit(0)).alias("n_edges"),
    )


def drug_pairs_same_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct terms matched by one publication row, with the number of such rows.

    Each publication's terms are gathered once, as a sorted list the dictionary bounds, and its
    pairs are read off that list; counts combine partially before their shuffle.
    """
    _, edges = matched_publications(spark, tables_dir)
    per_publication = edges.groupBy("pub_id").agg(F.sort_array(F.collect_set("drug")).alias("terms"))
    firsts = per_publication.select("terms", F.posexplode("terms").alias("i", "drug_a"))
    later = F.slice("terms", F.col("i") + 2, F.size("terms"))
    return (
        firsts.select("drug_a", F.explode(later).alias("drug_b"))
        .groupBy("drug_a", "drug_b")
        .agg(F.count(F.lit(1)).alias("n_publications"))
    )


def atc_class_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class of the drug classification: its terms, those mentioned, and the publications mentioning them."""
    _, edges = matched_publications(spark, tables_dir)
    matches = runtime.stored(edges.select("pub_id", "drug"), "publication_terms")
    return classification.class_mentions(inputs.drugs(spark, tables_dir), matches)


def misspelled_mentions(spark: SparkSession, tables_dir: str, min_letters: int = spelling.MIN_LETTERS) -> DataFrame:
    """Words of all publication titles, deliveries included, that misspell a term by one character."""
    feeds = (
        inputs.articles_csv(spark, tables_dir).select("title"),
        inputs.articles_json(spark, tables_dir).select("title"),
        inputs.trials(spark, tables_dir).select(F.col("scientific_title").alias("title")),
        inputs.publication_deliveries(spark, tables_dir).select("title"),
    )
    return spelling.misspelled_mentions(reduce(DataFrame.union, feeds), inputs.drugs(spark, tables_dir), min_letters)


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of what each graph job returns, over the raw tables.

_W = "WITH " + inputs.EDGES_CTE

# The default anchor: among drugs with at least 3 article edges, the fewest, ties to the smallest name.
_ANCHOR_CTE = """,
anchor AS (
    SELECT drug AS a FROM edges WHERE type = 'pubmed'
    GROUP BY drug HAVING count(*) >= 3 ORDER BY count(*), drug LIMIT 1
)"""

_MENTIONS_LIST = """list(struct_pack(journal := journal, date := date, type := type, title := title)
         ORDER BY journal NULLS FIRST, date NULLS FIRST, type NULLS FIRST, title NULLS FIRST)"""

MENTION_EDGES_SQL = _W + "\nSELECT drug, journal, date, type, title FROM edges"

ARTICLE_EDGES_SQL = _W + "\nSELECT drug, journal, date, type, title FROM edges WHERE type = 'pubmed'"

MENTION_GRAPH_SQL = _W + f"\nSELECT drug, {_MENTIONS_LIST} AS mentions FROM edges GROUP BY drug"

ARTICLE_MENTION_GRAPH_SQL = (
    _W + f"\nSELECT drug, {_MENTIONS_LIST} AS mentions FROM edges WHERE type = 'pubmed' GROUP BY drug"
)

TOP_JOURNAL_SQL = _W + """
SELECT journal AS journal_with_most_drugs FROM edges GROUP BY journal
ORDER BY count(DISTINCT drug) DESC, journal ASC NULLS LAST LIMIT 1"""

DISTINCT_DRUGS_PER_JOURNAL_SQL = _W + "\nSELECT journal, count(DISTINCT drug) AS n_drugs FROM edges GROUP BY journal"

TOP_10_JOURNALS_SQL = _W + """
SELECT journal, count(DISTINCT drug) AS n_drugs FROM edges GROUP BY journal
ORDER BY n_drugs DESC, journal ASC NULLS LAST LIMIT 10"""

JOURNAL_RANKING_SQL = _W + """,
counts AS (SELECT journal, count(DISTINCT drug) AS n_drugs FROM edges GROUP BY journal)
SELECT journal, n_drugs, CAST(rank() OVER (ORDER BY n_drugs DESC) AS INTEGER) AS rank FROM counts"""

DISTINCT_DRUGS_SQL = _W + "\nSELECT DISTINCT drug FROM edges"

ARTICLE_EDGES_BUT_ANCHOR_SQL = _W + _ANCHOR_CTE + """
SELECT drug, journal, date, type, title FROM edges
WHERE type = 'pubmed' AND drug <> (SELECT a FROM anchor)"""

_ANCHOR_JOURNAL_EDGES = """
SELECT drug, journal, date, type, title FROM edges
WHERE type = 'pubmed' AND journal IN (
    SELECT journal FROM edges
    WHERE type = 'pubmed' AND drug = (SELECT a FROM anchor) AND journal IS NOT NULL)"""

ANCHOR_JOURNAL_EDGES_SQL = _W + _ANCHOR_CTE + _ANCHOR_JOURNAL_EDGES

CO_MENTIONED_DRUGS_SQL = _W + _ANCHOR_CTE + f""",
shared AS ({_ANCHOR_JOURNAL_EDGES})
SELECT DISTINCT drug AS drugs_in_same_journals FROM shared WHERE drug <> (SELECT a FROM anchor)"""

STRICT_CO_MENTIONED_DRUGS_SQL = _W + _ANCHOR_CTE + f""",
shared AS ({_ANCHOR_JOURNAL_EDGES})
SELECT DISTINCT drug AS drugs_in_same_journals FROM shared
WHERE drug <> (SELECT a FROM anchor)
  AND drug NOT IN (SELECT drug FROM edges WHERE type = 'clinical')"""

DRUG_MENTION_COUNTS_SQL = _W + """
SELECT drug,
       count(*) FILTER (WHERE type = 'pubmed') AS n_pubmed,
       count(*) FILTER (WHERE type = 'clinical') AS n_clinical,
       count(DISTINCT journal) AS n_journals
FROM edges GROUP BY drug"""

DRUG_PAIR_SHARED_JOURNALS_SQL = _W + """,
links AS (SELECT DISTINCT drug, journal FROM edges WHERE journal IS NOT NULL),
degree AS (SELECT drug, count(*) AS n FROM links GROUP BY drug)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n_shared,
       CAST(count(*) AS DOUBLE) / (da.n + db.n - count(*)) AS jaccard
FROM links a JOIN links b ON a.journal = b.journal AND a.drug < b.drug
JOIN degree da ON da.drug = a.drug JOIN degree db ON db.drug = b.drug
GROUP BY a.drug, b.drug, da.n, db.n"""

_NUMBERED_EDGES_CTE = """,
numbered AS (SELECT row_number() OVER () AS pub_id, * FROM publications),
pub_edges AS (
    SELECT p.pub_id, p.type, t.term AS drug
    FROM numbered p JOIN terms t ON contains(lower(p.title), t.term)
    WHERE p.title IS NOT NULL
)"""

DRUG_PAIRS_SAME_TITLE_SQL = "WITH " + inputs.CLEANED_TABLES_CTE + _NUMBERED_EDGES_CTE + """,
per_pub AS (SELECT DISTINCT pub_id, drug FROM pub_edges)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n_publications
FROM per_pub a JOIN per_pub b ON a.pub_id = b.pub_id AND a.drug < b.drug
GROUP BY a.drug, b.drug"""

MENTION_COVERAGE_SQL = "WITH " + inputs.CLEANED_TABLES_CTE + _NUMBERED_EDGES_CTE + """
SELECT n.type, count(*) AS n_publications,
       (SELECT count(DISTINCT pub_id) FROM pub_edges e WHERE e.type = n.type) AS n_with_mention,
       (SELECT count(*) FROM pub_edges e WHERE e.type = n.type) AS n_edges
FROM numbered n GROUP BY n.type"""

UNMATCHED_TERMS_SQL = _W + """
SELECT atccode, drug FROM drugs
WHERE drug IS NOT NULL AND lower(drug) NOT IN (SELECT drug FROM edges)"""

_USABLE_DATES_CTE = """,
usable AS (
    SELECT drug, journal,
           CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS day
    FROM edges
    WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND date <> '01/01/1900'
      AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
)"""

FIRST_MENTION_PER_DRUG_SQL = _W + _USABLE_DATES_CTE + """,
firsts AS (SELECT drug, min(day) AS first_date FROM usable GROUP BY drug)
SELECT f.drug, f.first_date, min(u.journal) AS journal, count(*) AS n_on_first_date
FROM firsts f JOIN usable u ON u.drug = f.drug AND u.day = f.first_date
GROUP BY f.drug, f.first_date"""

DRUG_MENTIONS_PER_YEAR_SQL = _W + _USABLE_DATES_CTE + """,
yearly AS (SELECT drug, CAST(year(day) AS INTEGER) AS year, count(*) AS n_mentions FROM usable GROUP BY ALL)
SELECT y.drug, y.year, y.n_mentions, coalesce(p.n_mentions, 0) AS prev_year
FROM yearly y LEFT JOIN yearly p ON p.drug = y.drug AND p.year = y.year - 1"""

TOP_3_DRUGS_PER_JOURNAL_SQL = _W + """,
counts AS (SELECT journal, drug, count(*) AS n_mentions FROM edges GROUP BY journal, drug),
ranked AS (
    SELECT journal, CAST(row_number() OVER (PARTITION BY journal ORDER BY n_mentions DESC, drug) AS INTEGER) AS rank,
           drug, n_mentions
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 3"""

ATC_CLASS_MENTIONS_SQL = _W + """,
classes AS (
    SELECT lower(drug) AS term, unnest(CASE
        WHEN atccode IS NOT NULL AND regexp_full_match(atccode, '[A-Z][0-9]{2}[A-Z]{0,2}')
        THEN list_distinct([atccode[:1], atccode[:3], atccode[:4], atccode[:5]])
        ELSE [NULL] END) AS class_code
    FROM drugs
),
numbered AS (SELECT row_number() OVER () AS n, title FROM publications WHERE title IS NOT NULL),
matched AS (SELECT DISTINCT n, term FROM numbered JOIN (SELECT DISTINCT term FROM terms) ON contains(lower(title), term))
SELECT class_code, CASE length(class_code) WHEN 1 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 3 WHEN 5 THEN 4 ELSE 0 END AS level,
       count(DISTINCT c.term) AS n_terms, count(DISTINCT m.term) AS n_mentioned, count(DISTINCT m.n) AS n_publications
FROM classes c LEFT JOIN matched m ON c.term = m.term GROUP BY class_code"""
