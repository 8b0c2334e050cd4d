"""Fingerprints of whole texts by context-triggered piecewise hashing.

A rolling hash of the last seven bytes decides where a text is cut, so an edit moves only the
cuts near it. Each piece adds one character to a signature. The cuts get rarer with a text's
length; a signature for the next rarer cuts is kept too, so that texts of up to four times the
length can be compared, by the edit distance of signatures made with equal cuts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.sources.tables import table_path

WINDOW = 7
SMALLEST_BLOCK = 3
# Longest signature. Blocks grow until all cuts of a text fit, so that every part of it counts.
SIGNATURE = 64
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _signature(data: bytes, ends: np.ndarray) -> str:
    cuts = [0, *ends.tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    view = memoryview(data)
    return "".join(ALPHABET[zlib.crc32(view[a:b]) & 63] for a, b in zip(cuts, cuts[1:]))


def fingerprint(data: bytes) -> str:
    """``block size:signature:signature at twice the block size``; equal bytes give equal ones."""
    block = SMALLEST_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    values = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    rolling = values.copy()
    for back in range(1, min(WINDOW, len(values))):
        rolling[back:] += values[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    rolling ^= rolling >> np.uint32(15)  # the low bits alone would follow the last bytes' low bits
    cut = np.flatnonzero(rolling % np.uint32(block) == block - 1)
    value = rolling[cut].astype(np.int64)
    while len(cut) >= SIGNATURE:  # the cuts of a doubled block are among those of the block
        block *= 2
        stays = value % block == block - 1
        cut, value = cut[stays], value[stays]
    rare = cut[value % (2 * block) == 2 * block - 1]
    return f"{block}:{_signature(data, cut + 1)}:{_signature(data, rare + 1)}"


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are: 0 (no comparable or like signature) to 1 (equal)."""
    a, b = (F.split(F.col(x) if isinstance(x, str) else x, ":") for x in (a, b))
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def like(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when((a[0] == b[0]) & (a[1] == b[1]) & (a[2] == b[2]), 1.0)
        .when(size_a == size_b, F.greatest(like(a[1], b[1]), like(a[2], b[2])))
        .when(size_a == 2 * size_b, like(a[1], b[2]))
        .when(size_b == 2 * size_a, like(a[2], b[1]))
        .otherwise(0.0)
    )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` of every whole text (a null one counts as empty), row by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_py() or "").encode()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, pa.string())], ["id", "fingerprint"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = docs.select("id").schema.add("fingerprint", "string")
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _in_order(docs: DataFrame, blocks: int) -> DataFrame:
    """``id, text`` in ascending blocks of ids, each sorted and followed by the next block's first row.

    ``extra`` marks those copies; the first row of all follows the last block.
    """
    limits = docs.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    splits = [float("-inf"), *sorted(set(limits)), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="id", outputCol="block", handleInvalid="keep").transform(docs)
    # One row for each block, so the driver and a broadcast hold them easily.
    firsts = sorted(docs.groupBy("block").agg(F.min("id").alias("first")).where("first is not null").collect())
    before = [(own["first"], firsts[i - 1]["block"]) for i, own in enumerate(firsts)]
    follows = F.broadcast(docs.sparkSession.createDataFrame(before, "first bigint, before double"))
    places = F.array_compact(F.array(
        F.struct("block", F.lit(False).alias("extra")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(True).alias("extra")))
    ))
    return (
        docs.join(follows, F.col("id") == F.col("first"), "left")
        .select("id", "text", F.explode(places).alias("place"))
        .select("id", "text", "place.*")
        .repartition("block")
        .sortWithinPartitions("block", "extra", "id", F.xxhash64("text"))
    )


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    last = None  # block, id, text and fingerprint of the row whose successor comes next
    for batch in batches:
        rows = []
        for doc_id, text, block, extra in zip(*(batch[c] for c in ("id", "text", "block", "extra")), strict=True):
            text, block = text.as_py() or "", block.as_py()
            if last is None and extra.as_py():
                continue  # further copies that repeat the id of the next block's first row
            own = fingerprint(text.encode())
            if last is not None:
                before, half = last[2], len(last[2]) // 2
                edited = (before[: len(before) - half] + text[:half]).encode()
                rows.append((last[1], len(before), hashlib.sha256(edited).hexdigest(), last[3], fingerprint(edited), own))
            last = None if extra.as_py() else (block, doc_id.as_py(), text, own)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)


def compare_edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of edited copies, and how alike they are.

    The edited text has the second half of the characters replaced by the start of the next
    document by id (the first one follows the last). A row without an id comes before all others.
    """
    no_id = F.lit(-(2**63))
    docs = spark.read.parquet(table_path(folder, "documents")).select(F.coalesce("doc_id", no_id).alias("id"), "text")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _in_order(docs, blocks)
        .mapInArrow(_compare_with_next, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")
        .select(
            F.nullif("doc_id", no_id).alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )
