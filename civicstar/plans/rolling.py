"""Rolling-year figures per department, merged from stored monthly summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.plans import star
from civicstar.sources.tables import Warehouse, new_run_dir

SUMMARIES = "department_months"
SUMMARIES_DDL = "department STRING, month DATE, requests BIGINT, locations BINARY, hours BINARY"
MONTHS = 12

# Sizes of the sketches. Distinct counts are off by about 0.8% (standard error), quantile ranks by
# less than 0.5% in 99 of 100 cases; small groups are exact or nearly so.
LOCATION_BITS = 14
HOURS_KEPT = 1024


def summarize_months(requests: DataFrame) -> DataFrame:
    """One row for each department and month: requests, and sketches of locations and hours to close."""
    hours = star.hours_between(star.open_time(), F.col("close_date"))
    known_location = F.when(F.col("location_key") != -1, F.col("location_key"))
    return requests.groupBy("department", star.month_start("open_date").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg(known_location, LOCATION_BITS).alias("locations"),
        F.kll_sketch_agg_double(hours, HOURS_KEPT).alias("hours"),
    )


def update_summaries(spark: SparkSession, wh: Warehouse, requests: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Summarize the months from ``since`` on (a first day) again and keep the stored earlier ones.

    Only facts from that day on are read. Without ``since``, all months are summarized. Returns the table.
    """
    if since is None:
        summaries = summarize_months(requests)
    else:
        earlier = wh.read(spark, SUMMARIES, SUMMARIES_DDL).where(F.col("month") < F.lit(since))
        summaries = earlier.unionByName(summarize_months(requests.where(F.col("open_date") >= F.lit(since))))
    wh.replace(summaries, SUMMARIES)
    return wh.read(spark, SUMMARIES, SUMMARIES_DDL)


def rolling_year(summaries: DataFrame) -> DataFrame:
    """Figures of each month and the eleven before it, for departments with requests in that time.

    Each summary is merged into the up to twelve windows it belongs to; facts are not read.
    """
    last = summaries.agg(F.max("month")).first()[0]
    end = F.least(F.add_months("month", MONTHS - 1), F.lit(last).cast("date"))
    windows = summaries.withColumn("month", F.explode(F.sequence("month", end, F.expr("INTERVAL 1 MONTH"))))
    merged = windows.groupBy("department", "month").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("locations"),
        F.kll_merge_agg_double("hours", HOURS_KEPT).alias("hours"),
    )
    closed = F.kll_sketch_get_n_double("hours") > 0
    quantiles = {n: F.when(closed, F.kll_sketch_get_quantile_double("hours", F.lit(q))) for n, q in (("p50_hours", 0.5), ("p90_hours", 0.9))}
    return merged.select("department", "month", "requests", "locations", *[q.alias(n) for n, q in quantiles.items()])


def department_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored facts with the department of their request detail."""
    rows = star.with_members(spark, sf_dir, star.read_fact(spark, sf_dir), {"request_dtl": ["department"]})
    known = F.when(F.col("request_dtl_key") != -1, F.col("department"))
    return rows.withColumn("department", F.coalesce(known, F.lit(C.NOT_AVAILABLE)))


def rolling_year_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store monthly summaries of all facts, then merge them into rolling years."""
    wh = Warehouse(new_run_dir(spark, "rolling-year"))
    return rolling_year(update_summaries(spark, wh, department_requests(spark, sf_dir)))
