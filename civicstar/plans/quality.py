"""Data-quality jobs: silver profiles, duplicate cases, key audits and referential checks.

All of them are grouped aggregates or anti joins; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators import dimensions as D
from civicstar.operators import staging as S
from civicstar.operators.areas import fill_areas
from civicstar.operators.dedupe import latest_version
from civicstar.plans import star
from civicstar.plans import staging as ST
from civicstar.schemas import FACT_KEY_COLUMNS, SILVER_COLUMNS
from civicstar.sources.tables import new_run_dir, table_path


def staged_silver(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Silver of the bronze Parquet export, staged into a fresh run folder."""
    return ST.stage_rows(spark, table_path(sf_dir, "intake_rows"), new_run_dir(spark, name))


def dedupe_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One silver row per case id: its latest known version."""
    return latest_version(staged_silver(spark, sf_dir, "dedupe"))


def enrich_missing_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver with missing areas filled from other requests at the same place, as written."""
    silver = staged_silver(spark, sf_dir, "areas")
    path = new_run_dir(spark, "enriched-silver")
    fill_areas(silver).write.parquet(path)
    return spark.read.schema(silver.schema).parquet(path)


def duplicate_case_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case ids held by more than one silver row, with rows, distinct versions and closures."""
    silver = staged_silver(spark, sf_dir, "duplicates")
    # Collapse identical rows first (a partial aggregate), then count per case id.
    versions = silver.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("case_enquiry_id")
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(F.col("case_status") == "CLOSED", F.col("_n")).otherwise(0))
            .cast("long")
            .alias("closed_rows"),
        )
        .filter(F.col("rows") > 1)
    )


def silver_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL count of each of the 35 silver columns, in one pass over the export that stores nothing."""
    classified = ST.classify_rows(spark, table_path(sf_dir, "intake_rows"))
    # Conditional counts, as a filter on the classification would evaluate every rule twice.
    rows = classified.select(*S.silver_columns(ST.DEFAULT_LOAD_TIME), (F.col(ST.KIND) == S.KIND_SILVER).alias("_silver"))
    counts = rows.agg(
        F.count_if("_silver").alias("_rows"),
        *[F.count_if(F.col("_silver") & F.col(c).isNull()).alias(c) for c in SILVER_COLUMNS],
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in SILVER_COLUMNS)
    return counts.selectExpr(
        f"stack({len(SILVER_COLUMNS)}, {stacked}) as (column_name, null_rows)", "_rows as rows"
    ).select("column_name", F.col("null_rows").cast("long"), F.col("rows").cast("long"))


def closure_reason_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closure notes grouped by their first sentence (text before the first period)."""
    silver = staged_silver(spark, sf_dir, "closure-reasons").filter(
        F.col("closure_reason").isNotNull()
    )
    head = F.upper(C.trim_blank(F.substring_index(F.col("closure_reason"), ".", 1)))
    return silver.groupBy(head.alias("head")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("case_enquiry_id").alias("cases"),
    )


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How late silver rows land after their open time, per landing month."""
    staged = ST.stage_rows_tables(
        spark, table_path(sf_dir, "intake_rows"), new_run_dir(spark, "late-arrivals")
    )
    silver = staged.silver(keep=("landed_at",)).filter(F.col("open_date").isNotNull())
    lateness = star.days_between(C.combine_datetime("open_date", "open_time"), F.col("landed_at"))
    return silver.groupBy(F.trunc(F.col("landed_at").cast("date"), "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > 7).alias("late_rows"),
        F.max(lateness).alias("max_lateness_days"),
    )


def unknown_key_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each of the ten fact keys, how many facts fell back to the unknown key -1."""
    fact = star.read_fact(spark, sf_dir)
    counts = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(k) == -1).alias(k) for k in FACT_KEY_COLUMNS],
    )
    stacked = ", ".join(f"'{k}', `{k}`" for k in FACT_KEY_COLUMNS)
    return counts.selectExpr(
        f"stack({len(FACT_KEY_COLUMNS)}, {stacked}) as (key_column, unknown_rows)", "_rows as rows"
    ).select(
        "key_column",
        F.col("unknown_rows").cast("long"),
        F.col("rows").cast("long"),
        # NULL rather than an error when the fact table is empty.
        F.try_divide(F.col("unknown_rows"), F.col("rows")).alias("unknown_share"),
    )


def fact_referential_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact keys that are neither -1 nor a member of their dimension, with their row counts.

    The fact's keys are first reduced to (key column, value, rows) with one aggregate, so each
    anti join compares distinct values, not fact rows.
    """
    fact = star.read_fact(spark, sf_dir)
    stacked = ", ".join(f"'{k}', `{k}`" for k in FACT_KEY_COLUMNS)
    values = (
        fact.selectExpr(f"stack({len(FACT_KEY_COLUMNS)}, {stacked}) as (key_column, key_value)")
        .filter(F.col("key_value") != -1)
        .groupBy("key_column", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dim_date, dim_time = star.calendar_tables(spark)
    members = [
        dim_date.select(F.lit(k).alias("key_column"), F.col("date_key").alias("key_value"))
        for k in ("open_date_key", "sla_date_key", "close_date_key")
    ] + [
        dim_time.select(F.lit(k).alias("key_column"), F.col("time_key").alias("key_value"))
        for k in ("open_time_key", "sla_time_key", "close_time_key")
    ]
    for name, (_, key) in star.DIMENSION_TABLES.items():
        members.append(
            star.read_dimension(spark, sf_dir, name).select(
                F.lit(key).alias("key_column"), F.col(key).alias("key_value")
            )
        )
    known = members[0]
    for m in members[1:]:
        known = known.unionByName(m)
    return values.join(known, ["key_column", "key_value"], "left_anti").select(
        "key_column", F.col("key_value").cast("long"), F.col("rows").cast("long")
    )


def stale_open_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored facts whose status is not CLOSED while the intake's latest version is closed.

    Facts are insert-only, so a case loaded while open stays open; this lists the cases a
    refresh would change: one row per stored fact row with its request id and status, and
    the latest intake version's status, closed date and closed time. The intake is reduced
    to one row per case with the map-side combined ``latest_version`` before the join.
    """
    latest = latest_version(staged_silver(spark, sf_dir, "stale-open")).select(
        "case_enquiry_id",
        F.col("case_status").alias("latest_status"),
        F.col("closed_date").alias("latest_closed_date"),
        F.col("closed_time").alias("latest_closed_time"),
    )
    fact = star.read_fact(spark, sf_dir).select(
        "request_id", "case_enquiry_id", F.col("status").alias("stored_status")
    )
    stale = F.coalesce(F.col("stored_status"), F.lit("")) != F.lit("CLOSED")
    return (
        fact.filter(stale)
        .join(latest, "case_enquiry_id")
        .filter(F.col("latest_status") == "CLOSED")
        .select(
            "request_id", "case_enquiry_id", "stored_status", "latest_status",
            "latest_closed_date", "latest_closed_time",
        )
    )


def dimension_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored dimension: members, largest key, unknown member, repeated keys."""
    rows = []
    for spec in D.MEMBER_DIMENSIONS:
        table = STORED_DIMENSIONS[spec.name]
        dim = spark.read.parquet(table_path(sf_dir, table))
        members, max_key, has_unknown = dim.agg(
            F.count(F.lit(1)),
            F.max(spec.key),
            F.coalesce(F.max(F.col(spec.key) == -1), F.lit(False)),
        ).first()
        repeated_keys = dim.groupBy(spec.key).count().filter(F.col("count") > 1).count()
        # groupBy treats NULL as equal to NULL, as the natural key requires.
        repeated_nk = dim.groupBy(*spec.natural_key).count().filter(F.col("count") > 1).count()
        rows.append((table, members, max_key, bool(has_unknown), repeated_keys, repeated_nk))
    # Four rows of scalars, one per dimension, each computed by Spark aggregates above.
    return spark.createDataFrame(
        rows,
        "dimension string, members bigint, max_key bigint, has_unknown_member boolean, "
        "repeated_keys bigint, repeated_natural_keys bigint",
    )


STORED_DIMENSIONS = {
    "dim_source": "wh_source",
    "dim_request_dtl": "wh_request_dtl",
    "dim_location": "wh_location",
    "dim_location_dtl": "wh_location_dtl",
}


# DuckDB statements of the audits over views named after the stored tables.
UNKNOWN_KEY_RATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_column, count(*) FILTER (WHERE {k} = -1) AS unknown_rows, count(*) AS rows, "
    f"(count(*) FILTER (WHERE {k} = -1)) / count(*) AS unknown_share FROM wh_fact_request"
    for k in FACT_KEY_COLUMNS
)

_MEMBER_KEYS_SQL = {
    "request_dtl_key": "SELECT request_dtl_key AS v FROM wh_request_dtl",
    "source_key": "SELECT source_key AS v FROM wh_source",
    "location_key": "SELECT location_key AS v FROM wh_location",
    "location_dtl_key": "SELECT location_dtl_key AS v FROM wh_location_dtl",
}
_DATE_KEYS_SQL = (
    "SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS v "
    "FROM generate_series(DATE '2015-01-01', DATE '2040-12-31', INTERVAL 1 DAY) g(d)"
)
_TIME_KEYS_SQL = "SELECT CAST(s // 3600 * 10000 + s % 3600 // 60 * 100 + s % 60 AS BIGINT) AS v FROM range(86400) g(s)"

FACT_REFERENTIAL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_column, {k} AS key_value, count(*) AS rows FROM wh_fact_request "
    f"WHERE {k} <> -1 AND {k} NOT IN ("
    + (_DATE_KEYS_SQL if "date" in k else _TIME_KEYS_SQL if "time" in k else _MEMBER_KEYS_SQL[k])
    + ") GROUP BY ALL"
    for k in FACT_KEY_COLUMNS
)
