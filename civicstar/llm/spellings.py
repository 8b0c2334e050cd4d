"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets an end mark and is written once from each of its characters on, the part before
moved behind the mark (a permuterm index). A word with a character replaced or missing then begins
like the original in the rotation that would end with this character. So all rotations are listed
twice: whole, and without their last character. In sorted order, equal ones stand together, and
the words of such a group are neighbours of each other.

A group holds at most one word for each letter of the alphabet, and one more. No word can have a
large group, however frequent it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.shared import stored

# Letters of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A spelling is taken for a variant of one that is so many times as frequent.
TIMES_AS_FREQUENT = 5

END_MARK = "$"
# Distinct words counted in a task before it passes them on.
COUNTED_TOGETHER = 500_000

_WORDS = re.compile(LETTERS)
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def plain_lower(word: str) -> str:
    """The word with A to Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct word of all whole texts and how often it occurs: ``word, n``."""

    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(map(plain_lower, found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch[0]:
                found.update(_WORDS.findall(text.as_py() or ""))
                if len(found) > COUNTED_TOGETHER:
                    yield counted(found)
                    found = Counter()
        yield counted(found)

    return texts.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the marked words, whole and without their last character.

    ``beginning`` is what to sort by. ``skipped`` says whether a character is left out, and ``first``
    whether it is the first of equal ones in a row: leaving out any of these gives the same word,
    which must count once.
    """
    size, at, marked = F.length("word"), F.col("at"), F.concat("word", F.lit(END_MARK))
    rows = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    from_here = F.substr(marked, at + 1)
    whole = F.struct(F.concat(from_here, F.substr("word", F.lit(1), at)).alias("beginning"), F.lit(False).alias("skipped"), F.lit(False).alias("first"))
    differs = F.substr("word", at, F.lit(1)) != F.substr("word", at - 1, F.lit(1))
    without = F.struct(F.concat(from_here, F.substr("word", F.lit(1), at - 1)).alias("beginning"), F.lit(True).alias("skipped"), ((at == 1) | differs).alias("first"))
    both = F.when(at == 0, F.array(whole)).otherwise(F.array(whole, without))
    return rows.select("word", "n", F.inline(both))


def _neighbours_in(group: list[dict]) -> Iterator[tuple]:
    """For each word of a group: its neighbours there, and the most frequent of them."""
    group.sort(key=lambda row: (-row["n"], row["word"]))
    for row in group:
        near = [
            other for other in group
            if other is not row and (row["skipped"] and other["skipped"] or (row if row["skipped"] else other)["first"])
        ]
        if near:
            yield row["word"], len(near), near[0]["n"], near[0]["word"]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours from rotations in sorted order; a group may go on in the next batch."""
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    held: list[dict] = []
    for batch in batches:
        found: list[tuple] = []
        beginning = batch["beginning"]
        same = pc.equal(beginning[1:], beginning[:-1]).to_numpy(zero_copy_only=False) if batch.num_rows > 1 else []
        starts = [0, *(i + 1 for i, equal in enumerate(same) if not equal), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            last = end == batch.num_rows
            if end - start == 1 and not last and not (start == 0 and held):
                continue  # alone
            group = batch.slice(start, end - start).to_pylist()
            if start == 0 and held:
                if held[0]["beginning"] == beginning[0].as_py():
                    group = held + group
                else:
                    found += _neighbours_in(held)
            held = []
            if last:
                held = group
            else:
                found += _neighbours_in(group)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 4, types, strict=True)], ["word", "n_near", "near_n", "near"])
    found = list(_neighbours_in(held))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], ["word", "n_near", "near_n", "near"])


def neighbours(words: DataFrame) -> DataFrame:
    """Words with neighbours: ``word, n_near``, and the most frequent neighbour, ``near``, with its ``near_n``.

    Ties go to the word that comes first by code points. ``words`` has distinct ``word``s and ``n``.
    """
    ordered = rotations(words).repartition("beginning").sortWithinPartitions("beginning")
    found = ordered.mapInArrow(_scan, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def root_forms(forms: DataFrame) -> DataFrame:
    """Where the forms of each word lead to: ``word, root``. ``forms`` has ``word, form`` and no circles.

    Each round doubles the steps taken, so that the longest chain needs few of them.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots"
        )
    return roots.select("word", "root")


def group_spellings(
    texts: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT
) -> DataFrame:
    """The spellings of all texts, each with the more frequent one that it is a variant of.

    One row per distinct word of enough characters and occurrences: ``word``, its count ``n``, the
    number of its neighbours ``n_near``, the most frequent of these as ``form`` with its count
    ``form_n`` if it occurs at least ``times`` as often (else null), and ``root``, to which the
    forms lead. Null and empty texts hold no words; repeated rows count again; other columns are
    ignored.
    """
    words = stored(count_words(texts, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    near = stored(neighbours(words), "word-neighbours")
    is_form = F.col("near_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    found = stored(found, "spellings")
    roots = root_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
