"""Communities of a weighted graph by greedy growth of modularity.

Modularity is the share of link weight inside communities less the share expected by chance. Every
member starts alone. Members move to the neighbouring community (or to one of their own) that
raises modularity most, then whole communities do the same, which merges them, and finally
communities that have fallen apart are divided. This repeats until nothing moves.

Moves are found for all members at once, by joins and aggregations over the links. Made together
they can spoil each other, so a round first tries a random half of them and keeps the result if
modularity rises. Otherwise it makes only moves that share no community: their gains add up
exactly. Modularity therefore rises in every round, and the search ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave import runtime
from termweave.operators.graph_algorithms import connected_groups
from termweave.runtime import stored

# Moves that gain less are left out.
MIN_GAIN = 5e-7


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= runtime.BROADCAST_MAX_ROWS else df


class _Graph:
    """``links``: ``x, y, w`` in both directions; ``total``: the sum of all w."""

    def __init__(self, links: DataFrame, total: float, members: int):
        self.links, self.total, self.members = links, total, members

    def seats(self) -> DataFrame:
        """Every member alone: ``x, d, community``, with d the weight of its links."""
        return self.links.groupBy("x").agg(F.sum("w").alias("d")).withColumn("community", F.col("x"))

    def named(self, seats: DataFrame, member: str, community: str) -> DataFrame:
        """The community of each member under other names, broadcast when there are few."""
        return _small(seats.select(F.col("x").alias(member), F.col("community").alias(community)), self.members)

    def judged(self, seats: DataFrame) -> tuple[DataFrame, float, int]:
        """``x, d, community, target, gain``, the modularity of ``seats`` and the number of moves that gain.

        ``gain`` is what the best move of a member adds, 0 where none does; a null ``target`` is a
        new community. The modularity leaves out links of a member to itself.
        """
        sizes = seats.groupBy("community").agg(F.sum("d").alias("size"))
        placed = stored(seats.join(_small(sizes, self.members), "community"), "communities")
        near = _small(placed.select(F.col("x").alias("y"), F.col("community").alias("near"), F.col("size").alias("near_size")), self.members)
        own = _small(placed.select("x", "d", "community"), self.members)
        total, d = F.lit(self.total), F.col("d")

        def value(weight: Column, others: Column) -> Column:
            """What a member adds to a community that the others form."""
            return 2 * weight / total - 2 * d * others / total / total

        at_home = F.col("near") == F.col("community")
        options = (
            self.links.where("x != y")
            .join(near, "y")
            .groupBy("x", "near", "near_size")
            .agg(F.sum("w").alias("w"))
            .join(own, "x")
            .groupBy("x")
            .agg(
                F.max(F.when(~at_home, F.struct(value(F.col("w"), F.col("near_size")).alias("value"), F.col("near")))).alias("best"),
                F.coalesce(F.sum(F.when(at_home, F.col("w"))), F.lit(0.0)).alias("inside"),
            )
        )
        inside = F.coalesce("inside", F.lit(0.0))
        best = F.greatest(F.col("best.value"), F.lit(0.0))
        gain = best - value(inside, F.col("size") - d)
        table = stored(
            placed.join(options, "x", "left").select(
                "x",
                "d",
                "community",
                F.when(F.col("best.value") >= 0, F.col("best.near")).alias("target"),
                F.when(gain > MIN_GAIN, gain).otherwise(0.0).alias("gain"),
                (inside / total - d * F.col("size") / total / total).alias("part"),
            ), "communities"
        )
        quality, moves = table.agg(F.sum("part"), F.count_if(F.col("gain") > 0)).first()
        return table, quality, moves

    def settled(self, seats: DataFrame) -> tuple[DataFrame, bool]:
        """Seats from which no single move gains, and whether any was made."""
        table, quality, moves = self.judged(seats)
        number = 0
        while moves:
            number += 1
            tried = self.judged(_moved(table, (F.col("gain") > 0) & (F.xxhash64("x", F.lit(number)) % 2 == 0), number))
            if tried[1] <= quality:
                tried = self.judged(_moved(_apart(table), F.col("gain") > 0, number))
            table, quality, moves = tried
        return table.select("x", "d", "community"), number > 0


def _moved(table: DataFrame, chosen: Column, number: int) -> DataFrame:
    """Seats after the chosen moves; a new community is named after its founder and the round."""
    target = F.coalesce("target", F.concat("x", F.lit(f"\n{number}")))
    return table.select("x", "d", F.when(chosen, target).otherwise(F.col("community")).alias("community"))


def _apart(table: DataFrame) -> DataFrame:
    """The table with a gain only for moves that are the best at both communities they touch."""
    rank = F.struct("gain", "x").alias("rank")
    moves = table.where("gain > 0")
    ends = moves.select(rank, F.explode(F.array("community", F.coalesce("target", F.concat(F.lit("\n"), "x")))).alias("end"))
    beaten = ends.groupBy("end").agg(F.max("rank").alias("first")).join(ends, "end").where("rank < first").select("rank.x").distinct()
    lost = beaten.withColumn("lost", F.lit(True))
    return table.join(lost, "x", "left").withColumn("gain", F.when(F.col("lost"), 0.0).otherwise(F.col("gain"))).drop("lost")


def communities(pairs: DataFrame) -> DataFrame:
    """``drug, community, n_terms``: the smallest term of each term's community, and its number of terms.

    ``pairs`` has ``drug_a, drug_b, n_publications``, each pair once. Every community is connected
    by links inside it, and no single move and no merger of two communities raises modularity
    further.
    """
    one_way = pairs.select(F.col("drug_a").alias("x"), F.col("drug_b").alias("y"), F.col("n_publications").cast("double").alias("w"))
    links = stored(one_way.union(one_way.select("y", "x", "w")), "communities")
    total, members = links.agg(F.sum("w"), F.count_distinct("x")).first()
    if not members:
        return links.select(F.col("x").alias("drug"), F.col("y").alias("community"), F.lit(0).cast("long").alias("n_terms"))
    graph = _Graph(links, total, members)
    seats = stored(graph.seats(), "communities")
    while True:
        seats, _ = graph.settled(seats)
        between = links.join(graph.named(seats, "x", "a"), "x").join(graph.named(seats, "y", "b"), "y")
        across = between.groupBy(F.col("a").alias("x"), F.col("b").alias("y")).agg(F.sum("w").alias("w"))
        groups = _Graph(stored(across, "communities"), total, members)
        merged, joined = groups.settled(groups.seats())
        if joined:
            renamed = groups.named(merged, "community", "joined")
            seats = stored(seats.join(renamed, "community").select("x", "d", F.col("joined").alias("community")), "communities")
            continue
        link = F.concat(F.least("x", "y"), F.lit("\n"), F.greatest("x", "y"))
        labels = stored(connected_groups(between.where("a = b").select("x", link.alias("link")), "x", "link"), "communities")
        parts = stored(seats.join(labels, "x", "left").select("x", "d", "community", F.coalesce("label", "x").alias("part")), "communities")
        n_parts, n_communities = parts.agg(F.count_distinct("part"), F.count_distinct("community")).first()
        seats = parts.select("x", "d", F.col("part").alias("community"))
        if n_parts == n_communities:
            break
    sizes = seats.groupBy("community").agg(F.count("*").alias("n_terms"))
    return seats.select(F.col("x").alias("drug"), "community").join(sizes, "community").select("drug", "community", "n_terms")
