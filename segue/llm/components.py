"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge, by randomised contraction.

    ``edges`` has two columns ``a`` and ``b`` of one type; direction, repeats and loops do
    not matter, and edges with a null end are ignored.  Returns (node, component), where
    ``component`` is some node of the component, the same for all its nodes.

    In each round every node moves to the neighbour (or itself) that comes first in an
    order drawn anew for the round, and the edges move along.  That leaves a constant
    fraction of the nodes in expectation, so the number of rounds grows with the logarithm
    of the largest component, whatever its shape; all tables shrink from round to round.
    Neighbour lists are never collected: a round is one aggregation and joins.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b").distinct(), "edges")
    moves = []
    while not edges.isEmpty():
        salt = F.lit(len(moves))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", salt).alias("h"), "b")).alias("m"))
        move = stored(first.select(F.col("a").alias("node"), F.when(
            F.struct(F.col("m.h"), F.col("m.b")) < F.struct(F.xxhash64("a", salt), F.col("a")),
            F.col("m.b")).otherwise(F.col("a")).alias("to")), "moves")
        moves.append(move)
        ends = (edges.join(move.toDF("a", "a_to"), "a").join(move.toDF("b", "b_to"), "b")
                .where("a_to <> b_to"))
        edges = stored(ends.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                       .distinct(), "edges")
    if not moves:
        return edges.toDF("node", "component")
    # Follow the moves from the last round back to the first: each table maps the nodes of
    # its round to their final component.
    final = moves[-1].toDF("node", "component")
    for move in reversed(moves[:-1]):
        final = (move.join(final.toDF("to", "component"), "to", "left")
                 .select("node", F.coalesce("component", "to").alias("component")))
    return final
