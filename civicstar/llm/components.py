"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.shared import BROADCAST_ROWS, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to: ``id, root``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links don't matter. Each
    round takes the smallest root among an id's neighbours and then the root of that root, so long
    chains shorten by more than half. Every round is written to the shared folder. While few ids are
    linked, their roots go to the links, so that a round shuffles rows only once.
    """
    links = links.select("a", "b").where("a <> b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")), "roots")
    few = roots.count() <= BROADCAST_ROWS  # every round has the same ids
    while True:
        known = F.broadcast(roots) if few else roots
        near = both.join(known.select(F.col("id").alias("b"), F.col("root").alias("near")), "b")
        # Once no link leads to another root, each component has its smallest id.
        if near.join(known.withColumnRenamed("id", "a"), "a").where("near <> root").isEmpty():
            return roots
        near = near.groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        taken = near.join(known, "id").select("id", F.least("root", "near").alias("via"))
        further = known.select(F.col("id").alias("via"), F.col("root").alias("further"))
        roots = stored(taken.join(further, "via").select("id", F.least("via", "further").alias("root")), "roots")
