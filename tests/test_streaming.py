"""Streaming jobs: files landing in two waves give the batch answer, and replays write nothing twice."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicstar.plans import staging as ST
from civicstar.plans import warehouse as W
from civicstar.schemas import BRONZE_FIELDS, SILVER_COLUMNS
from civicstar.sources.tables import join_path, new_run_dir
from civicstar.streaming import requests as R

SPLIT = dt.datetime(2019, 1, 1)


def _intake(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "intake_rows.parquet"))
    first = rows.orderBy("landed_at", "landing_file").first().asDict()
    # Made-up odd rows: a case re-delivered in a later file, a row landing 300 days late,
    # a header row and an exact repeat within one file.
    odd = []
    later = dict(
        first, landing_file="zz_later.csv", case_status="Closed",
        landed_at=first["landed_at"] + dt.timedelta(days=30),
    )
    odd.append(later)
    late = dict(first, case_enquiry_id="109999999999", open_dt="2023-08-01 10:15:00",
                landing_file="late.csv", landed_at=dt.datetime(2024, 5, 27))
    odd += [late, dict(late)]
    header = {f: f.upper() for f in BRONZE_FIELDS}
    header.update(landing_file="late.csv", landed_at=dt.datetime(2024, 5, 27))
    odd.append(header)
    extra = spark.createDataFrame(pd.DataFrame(odd)[rows.columns], rows.schema)
    return rows.unionByName(extra)


def _land_in_waves(spark, intake, start):
    root = new_run_dir(spark, "t-stream")
    landing, ckpt = join_path(root, "landing"), join_path(root, "ckpt")
    for wave in (intake.filter(F.col("landed_at") < SPLIT), intake.filter(F.col("landed_at") >= SPLIT)):
        wave.write.mode("append").parquet(landing)
        start(landing, ckpt).awaitTermination()
    return root


@pytest.fixture(scope="module")
def intake(spark, sf_small):
    return _intake(spark, sf_small)


@pytest.fixture(scope="module")
def batch_silver(spark, intake):
    from civicstar.operators import staging as S
    from civicstar.sources.bronze import bronze_from_rows

    staged = ST.write_staged(
        S.classify(bronze_from_rows(intake, ("landing_file", "landed_at"))),
        new_run_dir(spark, "t-batch"), ST.DEFAULT_LOAD_TIME,
    )
    return staged.silver(keep=("landing_file", "landed_at"))


def test_first_seen_stream_equals_batch_rule(spark, intake, batch_silver):
    out = join_path(new_run_dir(spark, "t-first"), "cases")
    _land_in_waves(spark, intake, lambda landing, ckpt: R.start_first_seen_stream(spark, landing, out, ckpt))
    got = {r.case_enquiry_id: tuple(r) for r in R.read_first_seen(spark, out).collect()}
    rows = batch_silver.collect()
    best = {}
    for r in rows:
        key = (r.landed_at, r.landing_file, tuple((v is None, v if v is not None else 0) for v in (r[c] for c in SILVER_COLUMNS)))
        if r.case_enquiry_id not in best or key < best[r.case_enquiry_id][0]:
            best[r.case_enquiry_id] = (key, tuple(r[c] for c in SILVER_COLUMNS))
    assert set(got) == set(best)
    for case, (_, row) in best.items():
        assert got[case] == row, case


def test_hourly_stream_equals_batch_count(spark, intake, batch_silver):
    out = join_path(new_run_dir(spark, "t-hourly"), "counts")
    _land_in_waves(spark, intake, lambda landing, ckpt: R.start_hourly_count_stream(spark, landing, out, ckpt))
    got = {(r.window_start, r.source): r.requests for r in R.read_hourly_counts(spark, out).collect()}
    want = {}
    for r in batch_silver.filter(F.col("open_date").isNotNull()).collect():
        hour = dt.datetime.combine(r.open_date, dt.time()) + dt.timedelta(hours=(r.open_time or 0) // 3_600_000)
        want[(hour, r.source)] = want.get((hour, r.source), 0) + 1
    assert got == want
    # The two rows that landed about 300 days after they opened are counted.
    late_hour = [n for (hour, _), n in got.items() if hour == dt.datetime(2023, 8, 1, 10)]
    assert sum(late_hour) >= 2


def test_request_stream_loads_first_seen_cases(spark, sf_small, intake, batch_silver):
    wh = W.stored_warehouse(spark, sf_small, "t-stream-wh")
    _land_in_waves(spark, intake, lambda landing, ckpt: R.start_request_stream(spark, landing, wh, ckpt))
    fact = W.read_table(spark, wh, W.FACT)
    stored = spark.read.parquet(os.path.join(sf_small, "wh_fact_request.parquet"))
    assert stored.exceptAll(fact).isEmpty()
    assert fact.select("request_id").distinct().count() == fact.count()
    new = fact.join(stored.select("request_id"), "request_id", "left_anti")
    # Expected: for each case not stored, every silver row of the first file giving it one.
    rows = batch_silver.join(stored.select("case_enquiry_id"), "case_enquiry_id", "left_anti").collect()
    first = {}
    for r in rows:
        k = (r.landed_at, r.landing_file)
        first[r.case_enquiry_id] = min(first.get(r.case_enquiry_id, k), k)
    want = sum(1 for r in rows if (r.landed_at, r.landing_file) == first[r.case_enquiry_id])
    assert new.count() == want
    assert new.groupBy("case_enquiry_id").count().count() == len(first)
    for spec_name, key in (("dim_source", "source_key"), ("dim_location", "location_key")):
        dim = W.read_table(spark, wh, spec_name)
        assert dim.select(key).distinct().count() == dim.count()
        assert new.filter(F.col(key) != -1).join(dim, key, "left_anti").isEmpty()


def test_replayed_batch_writes_nothing_twice(spark, sf_small, intake):
    wh = W.stored_warehouse(spark, sf_small, "t-replay")
    W.load_calendar(spark, wh)
    batch = intake.filter(F.col("landed_at") < SPLIT)
    R.load_request_batch(spark, wh, batch, 0, ST.DEFAULT_LOAD_TIME)
    counts = {t: W.read_table(spark, wh, t).count() for t in W.ALL_TABLES}
    R.load_request_batch(spark, wh, batch, 0, ST.DEFAULT_LOAD_TIME)
    assert {t: W.read_table(spark, wh, t).count() for t in W.ALL_TABLES} == counts


def test_first_file_rows_leaves_rows_in_place(spark):
    day = [dt.datetime(2020, 1, d) for d in (1, 2)]
    rows = [("a", "f1", day[0], 1), ("a", "f1", day[0], 2), ("a", "f2", day[1], 3), ("b", "f2", day[1], 4)]
    silver = spark.createDataFrame(rows, "case_enquiry_id string, landing_file string, landed_at timestamp_ntz, n int")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        first = R.first_file_rows(silver)
        assert sorted(r.n for r in first.collect()) == [1, 2, 4]
        assert "SortMergeJoin" not in first._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, previous)


def test_pick_first_takes_nulls_last_and_shuffles_values_once(spark):
    from civicstar.operators.dedupe import pick_first

    rows = [("a", None, "x"), ("a", 2, None), ("a", 2, "z"), ("b", None, None)]
    first = pick_first(spark.createDataFrame(rows, "id string, n int, t string"), "id", ["n", "t"])
    assert sorted(map(tuple, first.collect())) == [("a", 2, "z"), ("b", None, None)]
