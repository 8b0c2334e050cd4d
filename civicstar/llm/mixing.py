"""Mix sources to target weights by repeating or leaving out whole documents.

Every source gets a target number of words. Its documents share one rate, target over source
size; the whole part of the rate is taken as full copies, and the fractional part is rounded
by the pivotal method: two documents exchange words of their open shares at random until one
of them is taken whole or not at all, and the other goes on to the next exchange. An exchange
keeps both the words of the pair and each document's expected share, so a source misses its
target by half a document at most.

Exchanges run in blocks of documents. What a block leaves open (one document) moves to the next
level of the tree, where it meets those of other blocks, until one is left for each source.
Long documents come first in a block, so that what stays open is short.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.llm.shared import WORD, broadcast_if_small, stored
from civicstar.sources.tables import table_path

# Documents (or open remainders) that meet in one block, on average.
BLOCK = 128


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, documents, target``.

    ``sizes`` has ``source`` and ``size``. The sources in code point order (null last) take the
    weights in turn and share the words of all documents. No source gives more than
    ``max_repeats`` times its size; what it can't give is shared again by weight.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy("limit_per_weight", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # One row per source, so the windows below see a short table.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    return (
        sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.lit(list(map(float, weights))), F.col("place") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        # Words per unit of weight if all sources with a lower limit were already exhausted.
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onwards),
        )
        .withColumn(
            "level",
            F.min(F.when(F.col("limit_per_weight") >= F.col("level"), F.struct("limit_per_weight", "level")))
            .over(everything)["level"],
        )
        .select("source", "source_size", "documents", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _exchange(seed: int):
    """One step of the pivotal method as an ``aggregate`` function over a block."""

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        both = a["share"] + b["share"]
        most = F.least(a["size"].cast("double"), both)  # a's words if a gains
        gives = F.least(b["size"].cast("double"), both)  # b's words if b gains
        least = both - gives
        draw = F.abs(F.xxhash64(a["id"], b["id"], F.lit(seed)) % 1_000_003) / 1_000_003.0
        gains = F.coalesce(draw * (most - least) < a["share"] - least, F.lit(False)) | (most <= least)
        return F.transform(
            F.array(F.struct(F.when(gains, most).otherwise(least).alias("a"), F.when(gains, both - most).otherwise(gives).alias("b"))),
            lambda now: F.when(
                a["size"].isNull(), F.struct(b.alias("open"), state["settled"].alias("settled"))
            )
            .when(
                (now["a"] > 0) & (now["a"] < a["size"]),
                F.struct(
                    a.withField("share", now["a"]).alias("open"),
                    F.concat(state["settled"], F.array(b.withField("share", now["b"]))).alias("settled"),
                ),
            )
            .otherwise(
                F.struct(
                    b.withField("share", now["b"]).alias("open"),
                    F.concat(state["settled"], F.array(a.withField("share", now["a"]))).alias("settled"),
                )
            ),
        )[0]

    return step


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``size`` (words of the text, 0 for a null text),
    ``source_size``, ``target`` (of its source), ``copies`` and ``taken`` (``copies * size``).
    Draws depend on the ids and ``seed`` only, so a rerun agrees. Null sources form one source.
    A document without words is taken the whole part of its source's rate; an empty table gives
    an empty result. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = stored(source_targets(sized, weights, max_repeats), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(1.0)
    rows = sized.withColumnRenamed("source", "of").join(
        broadcast_if_small(targets), F.col("of").eqNullSafe(F.col("source"))
    )
    rows = rows.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
    level = rows.select(
        "source",
        F.ceil(F.col("documents") / BLOCK).alias("blocks"),
        F.struct(
            "size", "id", "source_size", "target", "whole",
            (F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)) * F.col("size")).alias("share"),
        ).alias("doc"),
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled = []
    for depth in range(max(1, math.ceil(math.log(max(largest, 2), BLOCK)) + 1)):
        empty = F.struct(F.lit(None).cast(level.schema["doc"].dataType).alias("open"), F.array().cast(f"array<{level.schema['doc'].dataType.simpleString()}>").alias("settled"))
        folded = stored(
            level.groupBy("source", "blocks", F.pmod(F.xxhash64("doc.id", F.lit(depth)), "blocks").alias("block"))
            .agg(F.sort_array(F.collect_list("doc"), asc=False).alias("docs"))
            .select("source", "blocks", F.aggregate("docs", empty, _exchange(seed + depth)).alias("result")),
            "mix-level",
        )
        settled.append(folded.select(F.explode("result.settled").alias("doc")))
        level = folded.select("source", F.ceil(F.col("blocks") / BLOCK).alias("blocks"), F.col("result.open").alias("doc"))
    # At most one open document is left for each source: it is taken if its share is over half.
    last = 2 * F.col("doc.share") > F.col("doc.size")
    parts = [s.withColumn("more", F.col("doc.share") > 0) for s in settled] + [level.select("doc", last.alias("more"))]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    copies = (F.col("doc.whole") + F.col("more").cast("long")).alias("copies")
    return result.select("doc.*", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row as often as ``mix`` (of ``mix_sources``) takes it.

    Columns stay as they are. Rows that share an id are all taken as often as the most taken.
    """
    copies = mix.groupBy(F.col(id_col).alias("mixed_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return (
        docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
        .join(copies, F.col("id").eqNullSafe(F.col("mixed_id")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc.*")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table with the default weights."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
