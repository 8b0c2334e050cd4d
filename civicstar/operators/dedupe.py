"""One row per case: pick a case's preferred version with an aggregate, not a window.

A window partitioned by case id would send every row of one id (for example the empty id,
which can be very common) to a single task. ``min`` over a struct that encodes the
preference order is an ordinary aggregate: Spark combines it map-side before the shuffle,
so a hot id arrives at its reducer as one row per input partition.

In a struct ``min``, NULL sorts first. Each preference is therefore encoded as a sort key in
which the wanted row is smallest: ``(value IS NULL, value)`` for ascending NULL last, and a
negated value for descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.schemas import SILVER_COLUMNS

_PICK = "_pick"

# So many case ids take about 100 MB of each executor's memory.
BROADCAST_CASES = 1_000_000


def pick_first(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """For each value of ``by``, the row that comes first in ascending order of ``columns``, NULL last.

    Returns ``by`` and ``columns``. The compared values are also the result, so each is shuffled once.
    """
    parts = [part for c in columns for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))]
    first = df.groupBy(by).agg(F.min(F.struct(*parts)).alias(_PICK))
    return first.select(by, *[F.col(f"{_PICK}.{c}").alias(c) for c in columns])


def version_rank(columns=SILVER_COLUMNS) -> Column:
    """A struct that is smallest for the version of a case to prefer: latest closed date, then
    latest closed time, NULL last; then ascending order of the other columns, NULL last.

    It holds the whole row, so that picking the smallest carries every value once. Each value
    follows a flag that tells whether it is NULL; structs within the struct would double its size.
    """
    values = {"closed_date": -F.unix_date("closed_date"), "closed_time": -F.col("closed_time")}
    values |= {c: F.col(c) for c in columns if c not in values and c != "case_enquiry_id"}
    return F.struct(*[part for c, value in values.items() for part in (F.isnull(c).alias(f"no_{c}"), value.alias(c))])


def ranked_columns(rank: str, columns=SILVER_COLUMNS) -> list[Column]:
    """The columns of the row that a ``version_rank`` was made from; the case id stands beside it."""
    values = {c: F.col(f"{rank}.{c}") for c in columns if c != "case_enquiry_id"}
    values |= {
        "case_enquiry_id": F.col("case_enquiry_id"),
        "closed_date": F.date_from_unix_date(-values["closed_date"]),
        "closed_time": -values["closed_time"],
    }
    return [values[c].alias(c) for c in columns]


def latest_version(silver: DataFrame, columns=SILVER_COLUMNS) -> DataFrame:
    """One silver row per case id (verbatim): latest closed date, then latest closed time,
    NULL last; remaining ties go to the first row in ascending order of the other silver
    columns, NULL last. Rows equal in every column count once. Only ``columns`` are compared
    and returned."""
    best = silver.groupBy("case_enquiry_id").agg(F.min(version_rank(columns)).alias(_PICK))
    return best.select(*ranked_columns(_PICK, columns))


def sent_if_few(cases: DataFrame) -> DataFrame:
    """``cases`` (ids and little else), marked for a broadcast join if there are at most ``BROADCAST_CASES``."""
    return F.broadcast(cases) if cases.count() <= BROADCAST_CASES else cases


def unseen_cases(rows: DataFrame, batch: DataFrame, seen: DataFrame) -> DataFrame:
    """``rows`` whose case id is not in ``seen``; all of them stem from ``batch``.

    ``seen`` grows with history, so it is first reduced to the batch's own ids. While those are
    few, Spark sends them to the stored ids instead of shuffling the whole history. The ids that
    both have are counted: up to ``BROADCAST_CASES`` of them go to the rows, which then stay where
    they are.
    """
    key = "case_enquiry_id"
    met = seen.select(key).join(batch.select(key).distinct(), key, "left_semi").distinct()
    return rows.join(sent_if_few(met), key, "left_anti")
