"""Dashboard reports over the stored star schema.

Each report is one declarative query over a pruned scan of the fact. Reports that group by
member attributes aggregate the fact by surrogate key first (combined map-side), join the
member columns to that much smaller aggregate, and re-aggregate — so a large dimension never
forces a shuffle of every fact row. Windows run only over already-aggregated rows, whose
count is bounded by the number of groups (days, months, types), never over fact rows —
except where a report needs each fact row's neighbours, which is bucketed by time so no
single task takes a hot group whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.plans import star
from civicstar.plans.star import (
    hours_between,
    members_of_aggregate,
    month_start,
    open_time,
    read_fact,
    with_members,
)

AS_OF = "2019-12-31 23:59:59"
CLOSED = "CLOSED"
ONTIME = "ONTIME"


def _open_year():
    return F.year("open_date").cast("int").alias("open_year")


def _rows() -> Column:
    return F.count(F.lit(1))


def _total(name: str) -> Column:
    return F.sum(name).cast("long").alias(name)


def request_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests, closures, on-time rate and mean hours to close per open year and channel."""
    h = hours_between(open_time(), F.col("close_date"))
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["source_key"], {"open_year": _open_year()},
        {
            "request_count": _rows(),
            "closed_count": F.count_if(F.col("status") == CLOSED),
            "on_time": F.count_if(F.col("on_time") == ONTIME),
            "hours": F.sum(h),
            "closes": F.count(F.when(F.col("close_date").isNotNull(), h)),
        },
        {"source": ["source"]},
    )
    return rows.groupBy("open_year", "source").agg(
        _total("request_count"), _total("closed_count"), _total("on_time"),
        F.sum("hours").alias("hours"), _total("closes"),
    ).select(
        "open_year", "source", "request_count", "closed_count",
        (F.col("on_time") / F.col("request_count")).alias("on_time_rate"),
        F.when(F.col("closes") > 0, F.col("hours") / F.col("closes")).alias("mean_hours_to_close"),
    )


def monthly_requests_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests per year, month and intake channel."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["source_key"],
        {
            "year": F.year("open_date").cast("int"),
            "month": F.month("open_date").cast("int"),
        },
        {"requests": _rows()},
        {"source": ["source"]},
    )
    return rows.groupBy("year", "month", "source").agg(_total("requests"))


def requests_by_neighborhood_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly requests and closures per neighborhood."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["location_key"],
        {"month": month_start("open_date")},
        {"requests": _rows(), "closed": F.count_if(F.col("status") == CLOSED)},
        {"location": ["neighborhood"]},
    )
    return rows.groupBy("neighborhood", "month").agg(_total("requests"), _total("closed"))


def on_time_rate_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of requests handled on time per department and open year."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["request_dtl_key"],
        {"open_year": _open_year()},
        {"requests": _rows(), "on_time": F.count_if(F.col("on_time") == ONTIME)},
        {"request_dtl": ["department"]},
    )
    return (
        rows.groupBy("department", "open_year")
        .agg(_total("requests"), _total("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("requests"))
    )


def sla_breach_by_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per work queue: requests, closed requests with a target, and those that missed it."""
    eligible = F.col("sla_date").isNotNull() & F.col("close_date").isNotNull()
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["request_dtl_key"], {},
        {
            "requests": _rows(),
            "eligible": F.count_if(eligible),
            "breached": F.count_if(eligible & (F.col("close_date") > F.col("sla_date"))),
        },
        {"request_dtl": ["queue"]},
    )
    return (
        rows.groupBy("queue")
        .agg(_total("requests"), _total("eligible"), _total("breached"))
        .withColumn(
            "breach_rate",
            F.when(F.col("eligible") > 0, F.col("breached") / F.col("eligible")),
        )
    )


def request_rollup_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests by neighborhood and ward, with neighborhood subtotals and a grand total."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["location_key", "location_dtl_key"], {},
        {"requests": _rows(), "closed": F.count_if(F.col("status") == CLOSED)},
        {"location": ["neighborhood"], "location_dtl": ["ward"]},
    ).withColumn("ward", F.coalesce(F.col("ward"), F.lit(-1).cast("long")))
    agg = rows.rollup("neighborhood", "ward").agg(
        _total("requests"), _total("closed"), F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("level"), "neighborhood", "ward", "requests", "closed"
    )


def top_request_types_by_neighborhood(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent request types in each neighborhood (ties: type ascending)."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["location_key", "request_dtl_key"], {},
        {"requests": _rows()},
        {"location": ["neighborhood"], "request_dtl": ["type"]},
    )
    counts = rows.groupBy("neighborhood", "type").agg(_total("requests"))
    # The window runs over (neighborhood, type) counts, one row per pair, not over facts.
    w = Window.partitionBy("neighborhood").orderBy(F.desc("requests"), F.asc_nulls_last("type"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("neighborhood", "rank", "type", "requests")
    )


def hourly_request_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests by ISO weekday (1 Monday .. 7 Sunday) and hour of opening."""
    rows = read_fact(spark, sf_dir).filter(F.col("open_time_key") != -1)
    return rows.groupBy(
        (F.weekday("open_date") + 1).cast("int").alias("weekday"),
        F.floor(F.col("open_time_key") / 10000).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def source_mix_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each intake channel's share of the year's requests."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["source_key"], {"open_year": _open_year()},
        {"requests": _rows()}, {"source": ["source"]},
    )
    counts = rows.groupBy("open_year", "source").agg(_total("requests"))
    # Window over (year, channel) counts only.
    year_total = F.sum("requests").over(Window.partitionBy("open_year"))
    return counts.withColumn("share", F.col("requests") / year_total)


def open_backlog_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests open at the end of each day, from the first to the last open date.

    A request is open on day d when it opened on or before d and closes after d. Each request
    adds +1 on its open date and -1 on its close day (when that is later), so the backlog is a
    running sum over the daily totals: the per-row work is one grouped aggregate, and the
    running sum only sees one row per day.
    """
    fact = read_fact(spark, sf_dir).select("open_date", "close_date").filter(
        F.col("open_date").isNotNull()
    )
    close_day = F.col("close_date").cast("date")
    counts_open = close_day.isNull() | (close_day > F.col("open_date"))
    opens = fact.select(
        F.col("open_date").alias("day"),
        F.when(counts_open, 1).otherwise(0).alias("delta"),
        F.lit(1).alias("opened"),
        F.lit(0).alias("closed"),
    )
    closes = fact.filter(close_day.isNotNull() & (close_day >= F.col("open_date"))).select(
        close_day.alias("day"),
        F.when(close_day > F.col("open_date"), -1).otherwise(0).alias("delta"),
        F.lit(0).alias("opened"),
        F.lit(1).alias("closed"),
    )
    daily = opens.unionByName(closes).groupBy("day").agg(
        F.sum("delta").alias("delta"),
        F.sum("opened").cast("long").alias("opened"),
        F.sum("closed").cast("long").alias("closed"),
    )
    lo, hi = fact.agg(F.min("open_date"), F.max("open_date")).first()
    if lo is None:
        return spark.createDataFrame(
            [], "day date, open_requests bigint, opened bigint, closed bigint"
        )
    days = spark.range((hi - lo).days + 1).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day")
    )
    # One row per calendar day: the running sum needs a total order over days only.
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = days.join(daily, "day", "left").select(
        "day",
        F.coalesce("delta", F.lit(0)).alias("delta"),
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
    )
    return per_day.select(
        "day",
        F.sum("delta").over(ordered).cast("long").alias("open_requests"),
        "opened",
        "closed",
    )


def overdue_open_requests_as_of(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Requests still open past their target time at ``as_of``, most overdue first."""
    t = F.lit(as_of).cast("timestamp_ntz")
    fact = read_fact(spark, sf_dir)
    overdue = (
        (open_time() <= t)
        & F.col("sla_date").isNotNull()
        & (F.col("sla_date") < t)
        & (F.col("close_date").isNull() | (F.col("close_date") > t))
    )
    return (
        fact.filter(overdue)
        .select(
            "request_id",
            "case_enquiry_id",
            star.days_between(F.col("sla_date"), t).alias("days_overdue"),
        )
        .orderBy(F.desc("days_overdue"), "request_id")
    )


def open_case_aging(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Requests open at ``as_of`` per department and age band."""
    t = F.lit(as_of).cast("timestamp_ntz")
    rows = with_members(spark, sf_dir, read_fact(spark, sf_dir), {"request_dtl": ["department"]})
    is_open = (open_time() <= t) & (F.col("close_date").isNull() | (F.col("close_date") > t))
    age = F.floor(star.days_between(open_time(), t))
    band = (
        F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    )
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir).filter(is_open), ["request_dtl_key"],
        {"band": band}, {"requests": _rows()}, {"request_dtl": ["department"]},
    )
    return rows.groupBy("department", "band").agg(_total("requests"))


def requests_by_grid_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests per open year and 0.01-degree map cell (exact decimal arithmetic)."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["location_key"], {"open_year": _open_year()},
        {"requests": _rows()}, {"location": ["latitude", "longitude"]},
    ).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(
        "open_year",
        F.floor(F.col("latitude") * 100).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") * 100).cast("long").alias("cell_lon"),
    ).agg(_total("requests"))


def monthly_volume_change_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests per type and month against the calendar month before."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["request_dtl_key"],
        {"month": month_start("open_date")}, {"requests": _rows()}, {"request_dtl": ["type"]},
    )
    counts = rows.groupBy("type", "month").agg(_total("requests"))
    prev = counts.select(
        F.col("type").alias("p_type"),
        F.add_months("month", 1).alias("p_month"),
        F.col("requests").alias("previous"),
    )
    joined = counts.join(
        prev,
        counts["type"].eqNullSafe(prev["p_type"]) & (counts["month"] == prev["p_month"]),
        "left",
    )
    return joined.select(
        "type",
        "month",
        "requests",
        F.coalesce("previous", F.lit(0)).cast("long").alias("previous"),
        (F.col("requests") - F.coalesce("previous", F.lit(0))).cast("long").alias("change"),
    )


def top_streets(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` streets with the most requests (ties: street ascending)."""
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir), ["location_key"], {},
        {"requests": _rows()}, {"location": ["street_name1"]},
    )
    counts = (
        rows.filter(F.col("street_name1") != C.UNKNOWN)
        .groupBy("street_name1")
        .agg(_total("requests"))
    )
    # A top-k report: the limit is the feature; Spark keeps k rows per task, then merges.
    top = counts.orderBy(F.desc("requests"), F.asc("street_name1")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("street_name1"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "street_name1", "requests")


def close_time_percentiles_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per request type."""
    rows = with_members(
        spark, sf_dir, read_fact(spark, sf_dir).filter(F.col("close_date").isNotNull()),
        {"request_dtl": ["type"]},
    )
    h = hours_between(open_time(), F.col("close_date"))
    agg = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile_approx(h, [0.5, 0.9], 10000).alias("_q"),
    )
    return agg.select(
        "type", "closed", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")
    )


def distinct_locations_by_month_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate number of distinct locations with requests per month (HyperLogLog++)."""
    rows = read_fact(spark, sf_dir).filter(F.col("location_key") != -1)
    return rows.groupBy(month_start("open_date").alias("month")).agg(
        F.approx_count_distinct("location_key", rsd=0.01).cast("long").alias("locations")
    )


def sla_target_hours_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smallest, mean and largest service-level target length (hours) per request type."""
    h = hours_between(open_time(), F.col("sla_date"))
    rows = members_of_aggregate(
        spark, sf_dir, read_fact(spark, sf_dir).filter(F.col("sla_date").isNotNull()),
        ["request_dtl_key"], {},
        {"rows": _rows(), "lo": F.min(h), "total": F.sum(h), "hi": F.max(h)},
        {"request_dtl": ["type"]},
    )
    return rows.groupBy("type").agg(
        _total("rows"), F.min("lo").alias("min_hours"), F.sum("total").alias("total"),
        F.max("hi").alias("max_hours"),
    ).select(
        "type", "rows", "min_hours", (F.col("total") / F.col("rows")).alias("mean_hours"),
        "max_hours",
    )


REPEAT_WINDOW_HOURS = 168


def repeat_requests_same_location(
    spark: SparkSession, sf_dir: str, within_hours: int = REPEAT_WINDOW_HOURS
) -> DataFrame:
    """Requests of the same kind at the same location within ``within_hours`` of an earlier one.

    For each request r the previous one is the latest strictly earlier request s of the same
    location and request detail, at most ``within_hours`` before (ties: largest request id).
    Rows are bucketed by time in blocks of ``within_hours``; each bucket also receives a copy
    of the bucket before it, so every candidate of a row is in its bucket's partition and no
    partition holds more than two blocks of one (location, request detail) pair.
    """
    span = within_hours * 3_600_000_000
    fact = read_fact(spark, sf_dir).filter(
        (F.col("location_key") != -1) & (F.col("request_dtl_key") != -1)
    )
    base = fact.select(
        "request_id",
        "location_key",
        "request_dtl_key",
        star.micros_since_epoch(open_time()).alias("t"),
    ).filter(F.col("t").isNotNull())
    base = base.withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    own = base.withColumn("probe", F.lit(True))
    carried = base.withColumn("bucket", F.col("bucket") + 1).withColumn("probe", F.lit(False))
    both = own.unionByName(carried)
    w = (
        Window.partitionBy("location_key", "request_dtl_key", "bucket")
        .orderBy("t")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prev = F.max(F.struct(F.col("t"), F.col("request_id"))).over(w)
    # A running frame, unlike one that slides, costs the same for every row of a busy place.
    found = both.withColumn("_prev", prev).filter(F.col("probe") & (F.col("t") - F.col("_prev.t") <= span))
    return found.select(
        "request_id",
        F.col("_prev.request_id").alias("previous_request_id"),
        ((F.col("t") - F.col("_prev.t")) / F.lit(3_600_000_000.0)).alias("hours_since"),
    )


def star_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact joined to every dimension: one wide, role-prefixed row per fact row."""
    fact = read_fact(spark, sf_dir)
    dim_date, dim_time = star.calendar_tables(spark)
    rows = fact
    for role in ("open", "sla", "close"):
        d = dim_date.select(
            F.col("date_key").alias(f"{role}_date_key"),
            F.col("date").alias(f"{role}_date_v"),
            F.col("year").alias(f"{role}_year"),
            F.col("month").alias(f"{role}_month"),
        )
        t = dim_time.select(
            F.col("time_key").alias(f"{role}_time_key"), F.col("time").alias(f"{role}_time")
        )
        rows = rows.join(d, f"{role}_date_key", "left").join(t, f"{role}_time_key", "left")
    rows = with_members(
        spark,
        sf_dir,
        rows,
        {
            "source": ["source"],
            "request_dtl": ["case_title", "subject", "reason", "type", "department", "queue"],
            "location": [
                "is_intersection", "street_name1", "street_name2", "neighborhood", "zipcode",
                "latitude", "longitude",
            ],
            "location_dtl": [
                "neighborhood_services_district", "police_district", "fire_district",
                "pwd_district", "city_council_district", "ward", "precinct",
            ],
        },
    )
    return rows.select(
        "request_id", "case_enquiry_id", "status", "on_time", "closure_reason",
        F.col("open_date_v").alias("open_date"), "open_year", "open_month", "open_time",
        F.col("sla_date_v").alias("sla_date"), "sla_year", "sla_month", "sla_time",
        F.col("close_date_v").alias("close_date"), "close_year", "close_month", "close_time",
        "source", "case_title", "subject", "reason", "type", "department", "queue",
        "is_intersection", "street_name1", "street_name2", "neighborhood", "zipcode",
        "latitude", "longitude", "neighborhood_services_district", "police_district",
        "fire_district", "pwd_district", "city_council_district", "ward", "precinct",
    )


# ---------------------------------------------------------------------------------------
# The same reports stated in DuckDB SQL over views named after the stored tables; tests
# compare each report with its statement.
# ---------------------------------------------------------------------------------------

# A fact row's open time: open_date plus the time of open_time_key (midnight when -1).
_OPEN_TIME_SQL = (
    "(CAST(f.open_date AS TIMESTAMP) + CASE WHEN f.open_time_key >= 0 THEN to_seconds("
    "f.open_time_key // 10000 * 3600 + f.open_time_key % 10000 // 100 * 60 + f.open_time_key % 100)"
    " ELSE INTERVAL 0 SECOND END)"
)


def _hours_sql(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 3600000000.0)"


REQUEST_REPORT_SQL = f"""
SELECT CAST(year(f.open_date) AS INTEGER) AS open_year, s.source,
       count(*) AS request_count,
       count(*) FILTER (WHERE f.status = 'CLOSED') AS closed_count,
       (count(*) FILTER (WHERE f.on_time = 'ONTIME')) / count(*) AS on_time_rate,
       avg({_hours_sql(_OPEN_TIME_SQL, 'f.close_date')}) FILTER (WHERE f.close_date IS NOT NULL)
         AS mean_hours_to_close
FROM wh_fact_request f LEFT JOIN wh_source s USING (source_key)
GROUP BY ALL
"""

MONTHLY_REQUESTS_BY_SOURCE_SQL = """
SELECT CAST(year(f.open_date) AS INTEGER) AS year, CAST(month(f.open_date) AS INTEGER) AS month,
       s.source, count(*) AS requests
FROM wh_fact_request f LEFT JOIN wh_source s USING (source_key)
GROUP BY ALL
"""

REQUESTS_BY_NEIGHBORHOOD_MONTH_SQL = """
SELECT l.neighborhood, CAST(date_trunc('month', f.open_date) AS DATE) AS month,
       count(*) AS requests, count(*) FILTER (WHERE f.status = 'CLOSED') AS closed
FROM wh_fact_request f LEFT JOIN wh_location l USING (location_key)
GROUP BY ALL
"""

ON_TIME_RATE_BY_DEPARTMENT_SQL = """
SELECT d.department, CAST(year(f.open_date) AS INTEGER) AS open_year, count(*) AS requests,
       count(*) FILTER (WHERE f.on_time = 'ONTIME') AS on_time,
       (count(*) FILTER (WHERE f.on_time = 'ONTIME')) / count(*) AS on_time_rate
FROM wh_fact_request f LEFT JOIN wh_request_dtl d USING (request_dtl_key)
GROUP BY ALL
"""

SLA_BREACH_BY_QUEUE_SQL = """
SELECT d.queue, count(*) AS requests,
       count(*) FILTER (WHERE f.sla_date IS NOT NULL AND f.close_date IS NOT NULL) AS eligible,
       count(*) FILTER (WHERE f.sla_date IS NOT NULL AND f.close_date IS NOT NULL
                        AND f.close_date > f.sla_date) AS breached,
       CASE WHEN eligible > 0 THEN breached / eligible END AS breach_rate
FROM wh_fact_request f LEFT JOIN wh_request_dtl d USING (request_dtl_key)
GROUP BY ALL
"""

REQUEST_ROLLUP_BY_AREA_SQL = """
WITH r AS (
  SELECT l.neighborhood, coalesce(t.ward, -1) AS ward, f.status
  FROM wh_fact_request f
  LEFT JOIN wh_location l USING (location_key)
  LEFT JOIN wh_location_dtl t USING (location_dtl_key)
)
SELECT CAST(2 - grouping(neighborhood) - grouping(ward) AS INTEGER) AS level, neighborhood, ward,
       count(*) AS requests, count(*) FILTER (WHERE status = 'CLOSED') AS closed
FROM r GROUP BY ROLLUP (neighborhood, ward)
"""

TOP_REQUEST_TYPES_BY_NEIGHBORHOOD_SQL = """
WITH c AS (
  SELECT l.neighborhood, d.type, count(*) AS requests
  FROM wh_fact_request f
  LEFT JOIN wh_location l USING (location_key)
  LEFT JOIN wh_request_dtl d USING (request_dtl_key)
  GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY requests DESC, type ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT neighborhood, rank, type, requests FROM r WHERE rank <= 5
"""

HOURLY_REQUEST_PROFILE_SQL = """
SELECT CAST(isodow(open_date) AS INTEGER) AS weekday, CAST(open_time_key // 10000 AS INTEGER) AS hour,
       count(*) AS requests
FROM wh_fact_request WHERE open_time_key <> -1
GROUP BY ALL
"""

SOURCE_MIX_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(f.open_date) AS INTEGER) AS open_year, s.source, count(*) AS requests
  FROM wh_fact_request f LEFT JOIN wh_source s USING (source_key) GROUP BY ALL
)
SELECT open_year, source, requests, requests / sum(requests) OVER (PARTITION BY open_year) AS share
FROM c
"""

OPEN_BACKLOG_BY_DAY_SQL = """
WITH bounds AS (SELECT min(open_date) AS lo, max(open_date) AS hi FROM wh_fact_request),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d))
SELECT days.day,
  (SELECT count(*) FROM wh_fact_request f WHERE f.open_date <= days.day
     AND (f.close_date IS NULL OR CAST(f.close_date AS DATE) > days.day)) AS open_requests,
  (SELECT count(*) FROM wh_fact_request f WHERE f.open_date = days.day) AS opened,
  (SELECT count(*) FROM wh_fact_request f WHERE CAST(f.close_date AS DATE) = days.day
     AND f.open_date <= days.day) AS closed
FROM days
"""

OVERDUE_OPEN_REQUESTS_AS_OF_SQL = f"""
SELECT f.request_id, f.case_enquiry_id,
       date_diff('microsecond', f.sla_date, TIMESTAMP '{AS_OF}') / 86400000000.0 AS days_overdue
FROM wh_fact_request f
WHERE {_OPEN_TIME_SQL} <= TIMESTAMP '{AS_OF}' AND f.sla_date IS NOT NULL
  AND f.sla_date < TIMESTAMP '{AS_OF}'
  AND (f.close_date IS NULL OR f.close_date > TIMESTAMP '{AS_OF}')
"""

OPEN_CASE_AGING_SQL = f"""
WITH r AS (
  SELECT d.department,
         floor(date_diff('microsecond', {_OPEN_TIME_SQL}, TIMESTAMP '{AS_OF}') / 86400000000.0) AS age
  FROM wh_fact_request f LEFT JOIN wh_request_dtl d USING (request_dtl_key)
  WHERE {_OPEN_TIME_SQL} <= TIMESTAMP '{AS_OF}'
    AND (f.close_date IS NULL OR f.close_date > TIMESTAMP '{AS_OF}')
)
SELECT department,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS band,
       count(*) AS requests
FROM r GROUP BY ALL
"""

REQUESTS_BY_GRID_CELL_SQL = """
SELECT CAST(year(f.open_date) AS INTEGER) AS open_year,
       CAST(floor(l.latitude * 100) AS BIGINT) AS cell_lat,
       CAST(floor(l.longitude * 100) AS BIGINT) AS cell_lon, count(*) AS requests
FROM wh_fact_request f JOIN wh_location l USING (location_key)
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
GROUP BY ALL
"""

MONTHLY_VOLUME_CHANGE_BY_TYPE_SQL = """
WITH c AS (
  SELECT d.type, CAST(date_trunc('month', f.open_date) AS DATE) AS month, count(*) AS requests
  FROM wh_fact_request f LEFT JOIN wh_request_dtl d USING (request_dtl_key) GROUP BY ALL
)
SELECT c.type, c.month, c.requests, coalesce(p.requests, 0) AS previous,
       c.requests - coalesce(p.requests, 0) AS change
FROM c LEFT JOIN c p ON p.type IS NOT DISTINCT FROM c.type
  AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = c.month
"""

TOP_STREETS_SQL = """
WITH c AS (
  SELECT l.street_name1, count(*) AS requests
  FROM wh_fact_request f LEFT JOIN wh_location l USING (location_key)
  WHERE l.street_name1 <> 'UNKNOWN' GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, street_name1 ASC) AS INTEGER) AS rank,
       street_name1, requests
FROM c ORDER BY rank LIMIT 20
"""

SLA_TARGET_HOURS_BY_TYPE_SQL = f"""
SELECT d.type, count(*) AS rows,
       min({_hours_sql(_OPEN_TIME_SQL, 'f.sla_date')}) AS min_hours,
       avg({_hours_sql(_OPEN_TIME_SQL, 'f.sla_date')}) AS mean_hours,
       max({_hours_sql(_OPEN_TIME_SQL, 'f.sla_date')}) AS max_hours
FROM wh_fact_request f LEFT JOIN wh_request_dtl d USING (request_dtl_key)
WHERE f.sla_date IS NOT NULL
GROUP BY ALL
"""

REPEAT_REQUESTS_SAME_LOCATION_SQL = f"""
WITH r AS (
  SELECT f.request_id, f.location_key, f.request_dtl_key, {_OPEN_TIME_SQL} AS t
  FROM wh_fact_request f WHERE f.location_key <> -1 AND f.request_dtl_key <> -1
), pairs AS (
  SELECT a.request_id, b.request_id AS previous_request_id,
         date_diff('microsecond', b.t, a.t) / 3600000000.0 AS hours_since,
         row_number() OVER (PARTITION BY a.request_id ORDER BY b.t DESC, b.request_id DESC) AS pick
  FROM r a JOIN r b ON a.location_key = b.location_key AND a.request_dtl_key = b.request_dtl_key
   AND b.t < a.t AND b.t >= a.t - INTERVAL 168 HOUR
)
SELECT request_id, previous_request_id, hours_since FROM pairs WHERE pick = 1
"""

STAR_VIEW_SQL = """
WITH dd AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS date,
         CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month
  FROM generate_series(DATE '2015-01-01', DATE '2040-12-31', INTERVAL 1 DAY) g(d)
), dt AS (
  SELECT CAST(s // 3600 * 10000 + s % 3600 // 60 * 100 + s % 60 AS BIGINT) AS time_key,
         printf('%02d:%02d:%02d', s // 3600, s % 3600 // 60, s % 60) AS time
  FROM range(86400) g(s)
)
SELECT f.request_id, f.case_enquiry_id, f.status, f.on_time, f.closure_reason,
  od.date AS open_date, od.year AS open_year, od.month AS open_month, ot.time AS open_time,
  sd.date AS sla_date, sd.year AS sla_year, sd.month AS sla_month, st.time AS sla_time,
  cd.date AS close_date, cd.year AS close_year, cd.month AS close_month, ct.time AS close_time,
  s.source, d.case_title, d.subject, d.reason, d.type, d.department, d.queue,
  l.is_intersection, l.street_name1, l.street_name2, l.neighborhood, l.zipcode, l.latitude, l.longitude,
  t.neighborhood_services_district, t.police_district, t.fire_district, t.pwd_district,
  t.city_council_district, t.ward, t.precinct
FROM wh_fact_request f
LEFT JOIN dd od ON od.date_key = f.open_date_key LEFT JOIN dt ot ON ot.time_key = f.open_time_key
LEFT JOIN dd sd ON sd.date_key = f.sla_date_key LEFT JOIN dt st ON st.time_key = f.sla_time_key
LEFT JOIN dd cd ON cd.date_key = f.close_date_key LEFT JOIN dt ct ON ct.time_key = f.close_time_key
LEFT JOIN wh_source s ON s.source_key = f.source_key
LEFT JOIN wh_request_dtl d ON d.request_dtl_key = f.request_dtl_key
LEFT JOIN wh_location l ON l.location_key = f.location_key
LEFT JOIN wh_location_dtl t ON t.location_dtl_key = f.location_dtl_key
"""
