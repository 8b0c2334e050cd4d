"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.sources.tables import new_run_dir

# A word is a run of characters other than space, tab and the line separators 0A to 0D.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"

# A table is broadcast only if it has been counted and holds no more rows than this.
BROADCAST_ROWS = 100_000
# The same for a table of nothing but ids (16 MB).
BROADCAST_IDS = 1_000_000
# Samples are drawn by hashes of so many bits, so that they hold rows of any table.
HASH_BITS = 62


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later steps start from the written table, so a lost executor never makes them repeat what
    led to it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it holds at most ``rows`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= rows else df


def words(text: Column | str) -> Column:
    """The words of a text in order; an empty array for a null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Splitting at one character is several times faster than at an expression, so only texts
    # with gaps other than spaces and line feeds pay for the latter.
    plain = F.flatten(F.transform(F.split(text, "\n"), lambda line: F.split(line, " ")))
    return F.array_remove(F.when(F.rlike(text, F.lit(r"[\x09\x0B-\x0D]")), F.split(text, WORD_GAP)).otherwise(plain), "")


def in_training_part(key: Column | str) -> Column:
    """False for the quarter of all keys that is held out from every fit."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % 4 != 2, F.lit(True))


def hash_limit(rows: int, most: int) -> int:
    """Below this lie the 62-bit hashes of about ``most`` of so many rows; of all rows, if there are no more."""
    return 2**HASH_BITS if rows <= most else 2**HASH_BITS * most // rows


def sample_by_hash(rows: DataFrame, key: str | Column, most: int, name: str) -> DataFrame:
    """All rows if there are at most ``most``; else about that many, chosen by the hash of a key."""
    drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 64 - HASH_BITS)
    return rows.where(drawn < F.lit(hash_limit(rows.count(), most)))
