"""Calendar dimensions generated by Spark: one row per day and one row per second of the day.

Both are built from ``spark.range`` with column arithmetic, so they are generated in parallel
and never pass through the driver. Their size is fixed by the calendar range (9,497 days for
2015-2040) and by the clock (86,400 seconds), which is what makes them safe to broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C

CALENDAR_FIRST = "2015-01-01"
CALENDAR_LAST = "2040-12-31"
SECONDS_PER_DAY = 86_400


def calendar_days(first: str = CALENDAR_FIRST, last: str = CALENDAR_LAST) -> int:
    d0 = _dt.date.fromisoformat(first)
    d1 = _dt.date.fromisoformat(last)
    return (d1 - d0).days + 1


def dim_date(spark: SparkSession, first: str = CALENDAR_FIRST, last: str = CALENDAR_LAST) -> DataFrame:
    """One row per day from ``first`` to ``last``, both included: key yyyyMMdd and its parts."""
    day = F.date_add(F.lit(first).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(calendar_days(first, last))
        .select(day.alias("date"))
        .select(
            C.date_key("date", first, last).alias("date_key"),
            "date",
            F.year("date").cast("long").alias("year"),
            F.month("date").cast("long").alias("month"),
            F.dayofmonth("date").cast("long").alias("day"),
        )
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per second of the day: key HHmmss, ``HH:mm:ss`` text, hour, minute, second."""
    s = F.col("id")
    hour, minute, second = F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    return spark.range(SECONDS_PER_DAY).select(
        (hour * 10000 + minute * 100 + second).cast("long").alias("time_key"),
        F.format_string("%02d:%02d:%02d", hour, minute, second).alias("time"),
        hour.cast("long").alias("hour"),
        minute.cast("long").alias("minute"),
        second.cast("long").alias("second"),
    )
