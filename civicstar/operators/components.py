"""Connected components of a table of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.sources.tables import new_run_dir


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "component-links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``id, root`` for every id that is linked to a smaller one: the smallest id it is connected to.

    ``links`` has two columns of ids; direction, repeats and links of an id to itself don't matter.
    Links are moved towards smaller ids, alternately for the larger and the smaller neighbours of
    every id, until each component is a star around its smallest id. The number of rounds grows with
    the logarithm of the ids, also for long chains. Neighbours are never gathered in one row, and
    every round is written to the shared folder.
    """
    a, b = links.columns
    links = _written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("root", "id")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("root"))
        larger = both.where("near > id").join(least, "id").select(F.col("near").alias("id"), "root").distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = _written(smaller.union(least).distinct())
        before, now = now, _state(links)
    return links
