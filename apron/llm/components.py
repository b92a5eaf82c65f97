"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.llm.saved import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over links (a, b), for every linked id.

    Every id moves to its smallest neighbour and links move along, until none is left. Links
    between ids that moved to the same place vanish, so a star takes one pass and a chain a
    number of passes that grows with the logarithm of its length.
    """
    left = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while left.take(1):
        both = left.union(left.select("b", "a"))
        moves = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("to")))
        if found is None:
            found = moves.withColumnRenamed("to", "component")
        else:
            found = saved(
                found.join(moves.withColumnRenamed("id", "component"), "component", "left")
                .select("id", F.coalesce("to", "component").alias("component"))
            )
        from_a, from_b = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        left = saved(
            left.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    return found if found is not None else left.toDF("id", "component")
