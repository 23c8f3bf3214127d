"""Iterative algorithms on the undirected drug-journal graph of the edge table, and on pairs of drugs.

Nodes are the distinct drugs and the distinct non-null journals; a link joins a drug to every
journal it has an edge with, repeated edges counted once. Each iteration is a pair of joins
and aggregations over the links; lineage is cut with a reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termweave import runtime
from termweave.operators.journals import drug_journal_pairs
from termweave.runtime import stored


def checkpointed(df: DataFrame) -> DataFrame:
    runtime.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_groups(links: DataFrame, item: str, group: str) -> DataFrame:
    """``item, label``: label = the smallest item (code point order) connected to it over shared groups.

    Every item starts with its own name as label. Each round a group takes the smallest label
    of its items, and an item the smallest label of its groups and of the item it is labelled
    with; following labels this way shortens chains by halves. Rounds stop when no label
    changes. Only labels of items are kept between rounds.
    """
    links = checkpointed(links.select(item, group).distinct())
    labels = checkpointed(links.select(item).distinct().withColumn("label", F.col(item)))
    changed = True
    while changed:
        known = runtime.broadcast_if_small(labels)
        group_label = links.join(known, item).groupBy(group).agg(F.min("label").alias("label"))
        followed = labels.join(known.select(F.col(item).alias("label"), F.col("label").alias("next")), "label")
        updated = checkpointed(
            labels.union(links.join(group_label, group).select(item, "label"))
            .union(followed.select(item, "next"))
            .groupBy(item)
            .agg(F.min("label").alias("label"))
        )
        changed = not updated.join(labels, [item, "label"], "left_anti").isEmpty()
        labels = updated
    return labels


def drug_journal_components(edges: DataFrame) -> DataFrame:
    """``drug, component, size``: component = smallest drug connected to it over shared journals.

    A drug without any journal is a component of its own.
    """
    labels = connected_groups(drug_journal_pairs(edges), "drug", "journal")
    labels = edges.select("drug").distinct().join(labels, "drug", "left").withColumn("label", F.coalesce("label", "drug"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "drug", F.col("label").alias("component"), "size"
    )


def term_distances(edges: DataFrame, anchor: str) -> DataFrame:
    """``drug, steps``: fewest steps from the anchor to each drug, from drug to drug over shared journals.

    Null where no chain leads. Each round carries only the drugs and journals reached for the
    first time, so every link is followed once.
    """
    links = stored(drug_journal_pairs(edges), "term_graph")
    drugs = edges.select("drug").distinct()
    newest = reached = stored(drugs.where(F.col("drug") == F.lower(F.lit(anchor))).withColumn("steps", F.lit(0)), "term_graph")
    journals = None
    steps = 0
    while not newest.isEmpty():
        steps += 1
        opened = links.join(newest.select("drug"), "drug", "left_semi").select("journal").distinct()
        if journals is not None:
            opened = opened.join(journals, "journal", "left_anti")
        opened = stored(opened, "term_graph")
        journals = opened if journals is None else stored(journals.union(opened), "term_graph")
        found = links.join(opened, "journal", "left_semi").select("drug").distinct()
        newest = stored(found.join(reached, "drug", "left_anti").withColumn("steps", F.lit(steps)), "term_graph")
        reached = stored(reached.union(newest), "term_graph")
    return drugs.join(reached, "drug", "left")


def core_terms(pairs: DataFrame) -> DataFrame:
    """``drug, n_partners, core``: how deep each term sits in the densely linked part of the graph.

    ``core`` is the largest k for which the term stays when terms with fewer than k remaining
    partners are removed again and again. All terms start with their number of partners. A round
    lowers each to the largest k of which k partners have at least k, from a histogram of the
    partners' values; what no longer changes is the core. ``pairs`` has ``drug_a, drug_b``.
    """
    one_way = pairs.select("drug_a", "drug_b")
    links = stored(one_way.union(one_way.select("drug_b", "drug_a")).distinct().toDF("drug", "partner"), "term_graph")
    partners = links.groupBy("drug").agg(F.count("*").alias("n_partners"))
    cores = stored(partners.withColumn("core", F.col("n_partners")), "term_graph")
    from_above = W.partitionBy("drug").orderBy(F.col("value").desc())
    changed = True
    while changed:
        values = runtime.broadcast_if_small(cores.select(F.col("drug").alias("partner"), F.col("core").alias("value")))
        lowered = (
            links.join(values, "partner")
            .groupBy("drug", "value")
            .agg(F.count("*").alias("n"))
            .select("drug", F.least("value", F.sum("n").over(from_above)).alias("k"))
            .groupBy("drug")
            .agg(F.max("k").alias("k"))
        )
        updated = stored(cores.join(lowered, "drug").select("drug", "n_partners", F.least("core", "k").alias("core")), "term_graph")
        changed = not updated.join(cores, ["drug", "core"], "left_anti").isEmpty()
        cores = updated
    return cores.select("drug", "n_partners", F.col("core").cast("int").alias("core"))


def drug_journal_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    check_every: int = 10,
) -> DataFrame:
    """``node, kind, score``: PageRank of the undirected drug-journal graph, uniform teleport.

    ``score(v) = (1 - damping) / N + damping * sum(score(u) / degree(u))`` over neighbours u.
    Every node has a neighbour, so no mass leaks and scores sum to 1.

    Each link becomes two arcs carrying ``1 / degree`` of their source; one step joins the
    arcs with the current scores once and sums per destination, so steps chain linearly.
    Every ``check_every`` steps the scores are checkpointed and iteration stops once one
    step changes no score by more than ``tolerance`` times that score.
    """
    links = drug_journal_pairs(edges)
    drug_deg = links.groupBy("drug").agg(F.count(F.lit(1)).alias("dd"))
    journal_deg = links.groupBy("journal").agg(F.count(F.lit(1)).alias("jd"))
    weighted = links.join(drug_deg, "drug").join(journal_deg, "journal")
    arcs = checkpointed(
        weighted.select(
            F.col("drug").alias("src"), F.lit("drug").alias("src_kind"),
            F.col("journal").alias("dst"), F.lit("journal").alias("dst_kind"),
            (F.lit(1.0) / F.col("dd")).alias("w"),
        ).unionByName(
            weighted.select(
                F.col("journal").alias("src"), F.lit("journal").alias("src_kind"),
                F.col("drug").alias("dst"), F.lit("drug").alias("dst_kind"),
                (F.lit(1.0) / F.col("jd")).alias("w"),
            )
        )
    )
    nodes = checkpointed(
        arcs.groupBy(F.col("src").alias("node"), F.col("src_kind").alias("kind")).agg(F.count(F.lit(1)).alias("degree"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", "kind", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    # The node count is known, so the score table is broadcast only when it is bounded.
    small = n <= runtime.BROADCAST_MAX_ROWS

    def step(current: DataFrame) -> DataFrame:
        scores = current.select(F.col("node").alias("src"), F.col("kind").alias("src_kind"), "score")
        scores = F.broadcast(scores) if small else scores
        return (
            arcs.join(scores, ["src", "src_kind"])
            .groupBy(F.col("dst").alias("node"), F.col("dst_kind").alias("kind"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("w"))).alias("score"))
        )

    # Without teleporting, scores would be proportional to degree: a start close to the result.
    scores = checkpointed(nodes.select("node", "kind", (F.col("degree") / F.lit(arcs.count())).alias("score")))
    while True:
        previous = scores
        for _ in range(check_every - 1):
            previous = step(previous)
        previous = checkpointed(previous)
        current = checkpointed(step(previous))
        delta = (
            current.alias("c")
            .join(previous.alias("p"), ["node", "kind"])
            .agg(F.max(F.abs(F.col("c.score") - F.col("p.score")) / F.col("c.score")))
            .first()[0]
        )
        scores = current
        if delta is None or delta < tolerance:
            break
    return scores.select("node", "kind", "score")
