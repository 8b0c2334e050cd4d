"""Loads of an empty export, a busy place, and requests dated in the future."""

import datetime as dt
import os

from pyspark.sql import functions as F

from civicstar.plans import layout, reports, warehouse
from civicstar.plans import staging as ST
from civicstar.sources.tables import join_path, new_run_dir, table_path
from civicstar.streaming import requests as R


def test_empty_export_loads_nothing(spark, sf_small):
    root = new_run_dir(spark, "t-empty")
    empty = join_path(root, "intake_rows")
    spark.read.parquet(table_path(sf_small, "intake_rows")).limit(0).write.parquet(empty)
    silver = ST.stage_rows(spark, empty, join_path(root, "out"))
    assert silver.count() == 0
    assert len(silver.columns) == 35


def test_empty_table_is_written_by_year(spark):
    rows = spark.createDataFrame([], "request_id bigint, open_date date")
    stored = layout.write_partitioned(rows, join_path(new_run_dir(spark, "t-years"), "t"), ["request_id"])
    assert stored.count() == 0
    assert stored.columns == ["request_id", "open_date", "open_year"]


def test_busy_place_takes_seconds(spark, sf_small, monkeypatch):
    start = dt.datetime(2024, 3, 1)
    n = 30_000
    fact = spark.range(n).select(
        F.col("id").alias("request_id"),
        F.lit(1).cast("long").alias("location_key"),
        F.lit(1).cast("long").alias("request_dtl_key"),
        F.lit(start.date()).alias("open_date"),
        F.col("id").alias("second"),
    )
    monkeypatch.setattr(reports, "read_fact", lambda *_: fact)
    monkeypatch.setattr(reports, "open_time", lambda: F.timestamp_seconds(F.lit(1_709_251_200) + F.col("second")).cast("timestamp_ntz"))
    began = dt.datetime.now()
    found = reports.repeat_requests_same_location(spark, sf_small)
    assert found.agg(F.count("*"), F.min("hours_since"), F.max("hours_since")).first()[0] == n - 1
    assert (dt.datetime.now() - began).total_seconds() < 30


def test_future_request_drops_no_later_row(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "intake_rows.parquet"))
    landing, out = (join_path(new_run_dir(spark, "t-future"), x) for x in ("landing", "counts"))
    # A made-up request opened in 2039 lands first.
    future = rows.where("open_dt is not null and trim(open_dt) <> ''").limit(1).withColumn("open_dt", F.lit("2039-01-01 10:00:00")).withColumn("sla_target_dt", F.lit("")).withColumn("closed_dt", F.lit(""))
    for batch in (future, rows):
        batch.write.mode("append").parquet(landing)
        R.start_hourly_count_stream(spark, landing, out, join_path(landing + "-state")).awaitTermination()
    silver = ST.stage_rows(spark, landing, join_path(landing + "-staged"))
    assert R.read_hourly_counts(spark, out).agg(F.sum("requests")).first()[0] == silver.where("open_date is not null").count()


def test_calendar_is_completed_once(spark, sf_small):
    done = warehouse.complete_stored_calendar(spark, sf_small)
    assert {r.table_name: r["count"] for r in done.groupBy("table_name").count().collect()} == {"dim_date": 9497, "dim_time": 86400}
    assert done.select("table_name", "calendar_key").distinct().count() == 9497 + 86400
