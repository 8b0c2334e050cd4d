"""Case history: which state of a case was known when, and lookups in landing times.

At any moment, the known state of a case is its preferred version (see ``dedupe``) among the
rows landed by then. It only changes when a row lands that is preferred to all rows before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators.dedupe import ranked_columns, version_rank
from civicstar.schemas import STATE_COLUMNS

HISTORY_COLUMNS = ("case_enquiry_id", "version", "valid_from", "valid_to", *STATE_COLUMNS[1:])

_CASE = "case_enquiry_id"


def case_versions(rows: DataFrame, columns=STATE_COLUMNS) -> DataFrame:
    """Every state a case was known in, numbered in time, with its period of validity.

    ``rows`` holds the state columns and ``landed_at``. ``valid_to`` is the start of the next
    version, NULL for the last. Rows that repeat the known state or lose to it add no version.
    Versions given back as rows, ``valid_from`` as ``landed_at``, yield the same versions; so a
    history can be continued from its stored versions and new rows. With only the first of the state
    ``columns``, states that differ in later ones alone are one version.
    """
    # One row per case and landing time, combined before the shuffle. A case with very many rows
    # therefore takes no more rows to its task than there are landing times.
    landed = rows.groupBy(_CASE, "landed_at").agg(F.min(version_rank(columns)).alias("rank"))
    in_time = Window.partitionBy(_CASE).orderBy("landed_at")
    earlier = F.min("rank").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    changes = landed.withColumn("earlier", earlier).where("earlier IS NULL OR rank < earlier")
    return changes.select(
        _CASE,
        F.row_number().over(in_time).cast("long").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
        *ranked_columns("rank", columns)[1:],
    )


def target_time() -> Column:
    """The moment a case should be closed by; NULL without a target date."""
    return F.when(F.col("sla_target_date").isNotNull(), C.combine_datetime("sla_target_date", "sla_target_time"))


def still_open() -> Column:
    """True unless the case is known to be closed."""
    return ~F.col("case_status").eqNullSafe("CLOSED")


def first_moment_after(rows: DataFrame, at: Column, moments: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the first of ``moments`` (a column ``moment``) later than ``at``, else NULL.

    Rows meet the moments of one day by an equality join, so this needs no range join. The table
    of days is as long as the time that the moments span.
    """
    first, last = moments.agg(F.to_date(F.min("moment")), F.to_date(F.max("moment"))).first()
    if first is None:
        return rows.withColumn(name, F.lit(None).cast("timestamp_ntz"))
    found = moments.groupBy(F.to_date("moment").alias("day")).agg(F.sort_array(F.collect_set("moment")).alias("of_day"))
    days = rows.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    later = F.first(F.col("of_day")[0], ignorenulls=True).over(Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    days = days.join(found, "day", "left").withColumn("later", later)
    dated = rows.withColumn("_at", at).withColumn("_day", F.greatest(F.to_date("_at"), F.lit(first)))
    joined = dated.join(F.broadcast(days), F.col("_day") == F.col("day"), "left")
    of_day = F.filter("of_day", lambda moment: moment > F.col("_at"))
    # Only times have a moment after them; ``greatest`` skips a NULL time.
    moment = F.when(F.col("_at").isNotNull(), F.coalesce(F.try_element_at(of_day, F.lit(1)), F.col("later")))
    return joined.withColumn(name, moment).drop("_at", "_day", "day", "of_day", "later")


def overdue_from(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """Per case, the first of ``moments`` at which its known state was open past its target time.

    ``versions`` is a history; returns ``case_enquiry_id, alerted_at, sla_target, department, queue``
    with the values known at that moment. Cases that were never overdue have no row.
    """
    open_ones = versions.withColumn("sla_target", target_time()).where(still_open() & F.col("sla_target").isNotNull())
    # A version counts from its first moment on, so the moment before it is still too early.
    since = F.greatest("sla_target", F.timestamp_add("MICROSECOND", F.lit(-1), "valid_from"))
    checked = first_moment_after(open_ones, since, moments, "alerted_at")
    alerts = checked.where("alerted_at IS NOT NULL AND (valid_to IS NULL OR alerted_at < valid_to)")
    values = F.min(F.struct("alerted_at", "sla_target", "department", "queue")).alias("alert")
    return alerts.groupBy(_CASE).agg(values).select(_CASE, "alert.*")
