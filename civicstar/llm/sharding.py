"""Place documents into shards by a weighted hash tree of regions, racks and shards.

A document descends the tree from the top. At every level it draws a number for each child
from its id and the child's name, scaled by the child's weight, and follows the smallest. A
child's share of the documents is its share of the weight, and a draw never depends on the
siblings: when the weight below a child grows, documents move into that child only, and no
other subtree exchanges any.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.llm.shared import stored
from civicstar.sources.tables import table_path

# Bytes that a stored document takes besides its text.
ROW_BYTES = 16
# Parts in which the rows of a shard are numbered, each by a task of its own.
SLOT_PARTS = 64


class Shard(NamedTuple):
    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> list[Shard]:
    """``shards`` shards of equal weight, filling one rack after the other."""
    rack = [n // shards_per_rack for n in range(shards)]
    return [Shard(n, f"region {r // racks_per_region}", f"rack {r}") for n, r in enumerate(rack)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard in a region of its own, so documents move only into it."""
    new = max(s.shard for s in tree) + 1
    return [*tree, Shard(new, f"region of {new}", f"rack of {new}", weight)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The child that ``key`` follows: each child wins in proportion to its weight."""
    # An exponential waiting time for each child; 53 bits of the hash make a number in (0, 1).
    wait = [
        F.struct(
            (-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(2**53)) / weight).alias("wait"),
            F.lit(name).alias("name"),
        )
        for name, weight in sorted(children.items())
    ]
    return (F.least(*wait) if len(wait) > 1 else wait[0])["name"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of a row by its key. Rows with equal keys (null is one too) go together."""
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    leaves: dict[tuple[str, str], dict[str, float]] = defaultdict(dict)
    for s in tree:
        regions[s.region] += s.weight
        racks[s.region][s.rack] += s.weight
        leaves[s.region, s.rack][str(s.shard)] = s.weight

    def follow(chosen: Column, branches: dict[str, Column]) -> Column:
        below = None
        for name, branch in branches.items():
            below = F.when(chosen == name, branch) if below is None else below.when(chosen == name, branch)
        return below

    def descend(region: str) -> Column:
        return F.transform(
            F.array(_draw(key, racks[region])),
            lambda rack: follow(rack, {r: _draw(key, leaves[region, r]) for r in racks[region]}),
        )[0]

    return F.transform(F.array(_draw(key, regions)), lambda region: follow(region, {r: descend(r) for r in regions}))[0].cast("int")


def shard_documents(
    docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document by its id, and number the documents of each shard without gaps.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32`` (0 for a null text), ``law`` (``key``: the id decides), ``shard``, ``slot`` (from 0 in each
    shard) and ``grown_shard`` (the shard in the tree ``grown``). Rows that repeat an id share a
    shard and take slots of their own; an empty table gives an empty result.
    """
    key = F.col(id_col)
    placed = stored(
        docs.select(
            key,
            (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, grown).alias("grown_shard"),
            F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_PARTS)).alias("part"),
        ),
        "placed",
    )
    # A part's first slot follows from the sizes of the parts before it: 64 rows for each shard.
    first = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = first.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    in_part = Window.partitionBy("shard", "part").orderBy(key, "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(in_part) - 1)
        .join(F.broadcast(first), ["shard", "part"])
        .select(id_col, "size", "text_crc32", "law", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )


def shard_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 40 shards, with their places after a 41st is added."""
    tree = even_tree(40)
    return shard_documents(spark.read.parquet(table_path(folder, "documents")), tree, with_new_shard(tree))
