"""Warehouse loads: golden fact table, dense keys, dimension loads against a brute-force
restatement, and the load invariants (stored keys kept, reruns add nothing)."""

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicstar.operators import dimensions as D
from civicstar.operators.keys import number_rows
from civicstar.plans import staging as ST
from civicstar.plans import warehouse as W
from civicstar.sources.tables import new_run_dir

from . import brute_force as BF
from .test_staging import golden_lines, write_lines

FACT_KEYS = [
    "request_id", "case_enquiry_id", "open_date_key", "open_time_key", "sla_date_key",
    "sla_time_key", "close_date_key", "close_time_key", "request_dtl_key", "source_key",
    "location_key", "location_dtl_key",
]

GOLDEN_FACT = [
    (1, "1004", -1, 120000, 20150101, 120000, 20150102, 90000, 1, 1, 3, 2),
    (2, "1001", 20240115, 83005, 20240117, 83005, 20240116, 0, 3, 2, 1, 1),
    (3, "1005", 20240115, 90000, -1, -1, -1, -1, 3, 2, 1, 1),
    (4, "1002", 20240229, 235959, -1, -1, -1, -1, 2, 1, 2, 3),
    (5, "1003", -1, -1, -1, -1, -1, -1, -1, -1, -1, -1),
]


def test_golden_fact(spark):
    path = write_lines(spark, golden_lines(spark))
    wh = W.empty_warehouse(spark, "test-golden-wh")
    silver = ST.stage_lines(spark, path, new_run_dir(spark, "test-golden-stage"))
    result = W.run_load(spark, wh, silver=silver)
    got = sorted(tuple(r) for r in result.tables[W.FACT].select(*FACT_KEYS).collect())
    assert got == GOLDEN_FACT
    sources = sorted(tuple(r) for r in result.tables["dim_source"].collect())
    assert sources == [(-1, "Not Available"), (1, "APP"), (2, "PHONE")]
    dtl = {r.location_dtl_key: tuple(r)[1:] for r in result.tables["dim_location_dtl"].collect()}
    assert dtl[1] == (4, "A1", 3, "1A", 2, 3, "0306")
    assert dtl[2] == (7, "UNKNOWN", -1, "UNKNOWN", 5, 12, "UNKNOWN")
    assert dtl[3] == (13, "E13", 3, "10A", 2, 3, "1102")
    loc = {r.location_key: r for r in result.tables["dim_location"].collect()}
    assert (loc[2].street_name1, loc[2].street_name2, loc[2].is_intersection) == ("ELM ST", "OAK AVE", 1)
    assert str(loc[2].latitude) == "42.3594001" and str(loc[2].longitude) == "-71.0587001"
    assert (loc[3].street_name1, loc[3].is_intersection, loc[3].neighborhood) == ("PINE ST", 0, "Not Available")
    # A rerun on the same input adds nothing anywhere.
    before = {t: result.tables[t].count() for t in result.tables}
    again = W.run_load(spark, wh, silver=silver)
    assert {t: again.tables[t].count() for t in again.tables} == before


@pytest.mark.parametrize("partitions", [1, 3, 8, None])
def test_number_rows_equals_row_number(spark, partitions):
    # One hot value holds a third of the rows; later columns break the ties.
    rows = [("hot" if i % 3 == 0 else f"k{i % 17}", i % 5, None if i % 11 == 0 else i % 97, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b int, c int, d int")
    order = [F.col(c).asc_nulls_last() for c in ("a", "b", "c", "d")]
    numbered = number_rows(df, order, "key", start=100, num_partitions=partitions)
    got = {(r.a, r.b, r.c, r.d): r.key for r in numbered.frame.collect()}
    numbered.release()
    # A single-task row_number over 3,000 test rows gives the expected keys here.
    w = Window.orderBy(*order)
    want = {(r.a, r.b, r.c, r.d): r.k for r in df.select("a", "b", "c", "d", (F.row_number().over(w) + 100).alias("k")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(101, 3101))


def test_number_rows_with_coalesced_range_partitions(spark):
    """Adaptive execution merges small range partitions into a few groups of neighbours."""
    rows = [("hot" if i % 3 == 0 else f"k{i % 29}", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "a string, b int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        numbered = number_rows(df, order, "key")
        got = {(r.a, r.b): r.key for r in numbered.frame.collect()}
        parts = numbered._cached.rdd.getNumPartitions()
        numbered.release()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = {
        (r.a, r.b): r.k
        for r in df.select("a", "b", F.row_number().over(Window.orderBy(*order)).alias("k")).collect()
    }
    assert got == want
    assert 1 < parts < 50, parts


def _py(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _silver_records(spark, sf):
    silver = ST.stage_rows(spark, os.path.join(sf, "intake_rows.parquet"), new_run_dir(spark, "test-dims"))
    return silver, [{k: _py(v) for k, v in r.asDict().items()} for r in silver.collect()]


def _expected_new(stored_nk, candidates, start):
    new = sorted(set(candidates) - set(stored_nk), key=BF.sort_key_nulls_last)
    return {nk: start + i + 1 for i, nk in enumerate(new)}


def test_member_dimensions_match_brute_force(spark, sf_mid):
    silver, records = _silver_records(spark, sf_mid)
    wh = W.stored_warehouse(spark, sf_mid, "test-dims-wh")
    rules = {
        "dim_source": lambda s: (s["source"],) if s["source"] is not None else None,
        "dim_request_dtl": BF.request_nk,
        "dim_location": BF.location_nk,
        "dim_location_dtl": BF.district_nk,
    }
    for spec in D.MEMBER_DIMENSIONS:
        stored = [tuple(r) for r in W.read_table(spark, wh, spec.name).collect()]
        key_pos = spec.columns.index(spec.key)
        nk_pos = [spec.columns.index(c) for c in spec.natural_key]
        stored_nk = {tuple(r[i] for i in nk_pos): r[key_pos] for r in stored}
        start = max(max(stored_nk.values()), 0)
        cands = [c for c in (rules[spec.name](s) for s in records) if c is not None]
        want = _expected_new(stored_nk, cands, start)
        after = W.load_dimension(spark, wh, spec, silver)
        rows = [tuple(r) for r in after.collect()]
        got = {tuple(r[i] for i in nk_pos): r[key_pos] for r in rows}
        assert len(rows) == len(stored) + len(want), spec.name
        for nk, key in stored_nk.items():
            assert got[nk] == key, (spec.name, nk)
        for nk, key in want.items():
            assert got[nk] == key, (spec.name, nk)


def test_incremental_load_invariants(spark, sf_small):
    wh = W.stored_warehouse(spark, sf_small, "test-incremental")
    result = W.run_load(spark, wh, os.path.join(sf_small, "intake_rows.parquet"))
    fact = result.tables[W.FACT]
    stored = spark.read.parquet(os.path.join(sf_small, "wh_fact_request.parquet"))
    assert stored.exceptAll(fact).isEmpty()
    assert fact.select("request_id").distinct().count() == fact.count()
    new = result.new_facts
    m = stored.agg(F.max("request_id")).first()[0]
    ids = sorted(r[0] for r in new.select("request_id").collect())
    assert ids == list(range(m + 1, m + 1 + len(ids)))
    assert new.join(stored.select("case_enquiry_id"), "case_enquiry_id", "left_semi").isEmpty()
    for spec in D.MEMBER_DIMENSIONS:
        dim = result.tables[spec.name]
        assert dim.select(spec.key).distinct().count() == dim.count()
        assert dim.groupBy(*spec.natural_key).count().filter("count > 1").isEmpty()
        orphans = fact.filter(F.col(spec.key) != -1).join(dim, spec.key, "left_anti")
        assert orphans.isEmpty(), spec.name
    assert fact.count() == stored.count() + new.count()


def test_build_independent_of_partitioning_and_time_zone(spark, sf_small):
    """The same input gives the same warehouse under other shuffle widths and session zones."""
    bronze = os.path.join(sf_small, "intake_rows.parquet")
    results = []
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, zone in (("8", "UTC"), ("3", "America/New_York"), ("17", "Asia/Kolkata")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            wh = W.empty_warehouse(spark, f"t-invariant-{parts}")
            result = W.run_load(spark, wh, bronze)
            snapshot = {
                t: sorted(tuple(r) for r in result.tables[t].drop(*(["db_created_datetime"] if t == "silver" else [])).collect())
                for t in (W.FACT,) + tuple(s.name for s in D.MEMBER_DIMENSIONS)
            }
            results.append(snapshot)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert results[0] == results[1] == results[2]


def test_dimension_load_summary(spark, sf_small):
    summary = {r.table_name: r for r in W.dimension_load_summary(spark, sf_small).collect()}
    assert set(summary) == {s.name for s in D.MEMBER_DIMENSIONS} | {W.FACT}
    for name, r in summary.items():
        stored = spark.read.parquet(os.path.join(sf_small, f"{W.STORED_TABLES[name]}.parquet"))
        assert r.rows_before == stored.count()
        if r.rows_added:
            assert r.last_new_key - r.first_new_key + 1 == r.rows_added
            key = "request_id" if name == W.FACT else next(s.key for s in D.MEMBER_DIMENSIONS if s.name == name)
            assert r.first_new_key == max(stored.agg(F.max(key)).first()[0], 0) + 1
        else:
            assert r.first_new_key is None and r.last_new_key is None


def test_rerun_adds_nothing(spark, sf_small):
    rows = {r.table_name: r.rows_added for r in W.rerun_warehouse(spark, sf_small).collect()}
    assert rows == {t: 0 for t in W.ALL_TABLES}


def test_backfill_keeps_first_load(spark, sf_small):
    intake = spark.read.parquet(os.path.join(sf_small, "intake_rows.parquet"))
    early = F.col("landed_at") < F.lit("2020-01-01").cast("timestamp_ntz")
    wh = W.stored_warehouse(spark, sf_small, "t-backfill")
    first = W.load_bronze_subset(spark, wh, intake.filter(early), "early")
    first_fact = sorted(tuple(r) for r in first.tables[W.FACT].collect())
    first_dims = {s.name: sorted(tuple(r) for r in first.tables[s.name].collect()) for s in D.MEMBER_DIMENSIONS}
    second = W.load_bronze_subset(spark, wh, intake.filter(~early), "late")
    after = second.tables[W.FACT]
    assert spark.createDataFrame(first_fact, after.schema).exceptAll(after).isEmpty()
    for s in D.MEMBER_DIMENSIONS:
        stored = spark.createDataFrame(first_dims[s.name], second.tables[s.name].schema)
        assert stored.exceptAll(second.tables[s.name]).isEmpty()
    first_cases = {r[1] for r in first_fact}
    added = second.new_facts.select("case_enquiry_id").distinct().collect()
    assert not first_cases & {r[0] for r in added}
    full = W.backfill_in_two_loads(spark, sf_small)
    assert sorted(tuple(r) for r in full.collect()) == sorted(tuple(r) for r in after.collect())


def test_refresh_fact_from_silver(spark, sf_small):
    fact = W.refresh_fact_from_silver(spark, sf_small).collect()
    ids = sorted(r.request_id for r in fact)
    assert ids == list(range(1, len(fact) + 1))
    assert len({r.case_enquiry_id for r in fact}) == len(fact)
    ordered = sorted(fact, key=lambda r: r.request_id)
    keys = [((r.open_date is None), r.open_date or 0, r.case_enquiry_id) for r in ordered]
    assert keys == sorted(keys)


def test_fact_load_matches_brute_force(spark, sf_mid):
    import datetime as dt

    from civicstar.schemas import SILVER_COLUMNS

    wh = W.stored_warehouse(spark, sf_mid, "t-fact-bf")
    result = W.run_load(spark, wh, os.path.join(sf_mid, "intake_rows.parquet"))
    silver = [{k: _py(v) for k, v in r.asDict().items()} for r in result.silver.collect()]
    stored = spark.read.parquet(os.path.join(sf_mid, "wh_fact_request.parquet"))
    stored_cases = {r[0] for r in stored.select("case_enquiry_id").collect()}
    m = stored.agg(F.max("request_id")).first()[0]

    def nk_index(spec):
        pos = [spec.columns.index(c) for c in spec.natural_key]
        key = spec.columns.index(spec.key)
        out = {}
        for r in result.tables[spec.name].collect():
            nk = tuple(r[i] for i in pos)
            out[nk] = min(out.get(nk, r[key]), r[key])
        return out

    dims = {s.name: nk_index(s) for s in D.MEMBER_DIMENSIONS}
    rules = {
        "dim_source": lambda s: (s["source"],),
        "dim_request_dtl": BF.request_nk,
        "dim_location": BF.location_nk,
        "dim_location_dtl": BF.district_nk,
    }

    def date_key(d):
        if d is None or not (dt.date(2015, 1, 1) <= d <= dt.date(2040, 12, 31)):
            return -1
        return d.year * 10000 + d.month * 100 + d.day

    def time_key(ms):
        if ms is None:
            return -1
        s = ms // 1000
        return s // 3600 * 10000 + s % 3600 // 60 * 100 + s % 60

    def stamp(d, ms):
        return None if d is None else dt.datetime.combine(d, dt.time()) + dt.timedelta(milliseconds=ms or 0)

    new = [s for s in silver if s["case_enquiry_id"] not in stored_cases]
    order = ["open_date", "case_enquiry_id"] + [c for c in SILVER_COLUMNS if c not in ("open_date", "case_enquiry_id")]
    new.sort(key=lambda s: BF.sort_key_nulls_last(tuple(s[c] for c in order)))
    want = set()
    for i, s in enumerate(new):
        keys = []
        for spec in D.MEMBER_DIMENSIONS:
            if spec.name == "dim_source" and s["source"] is None:
                keys.append(-1)
            else:
                keys.append(dims[spec.name].get(rules[spec.name](s), -1))
        want.add((
            m + i + 1, s["case_enquiry_id"], s["open_date"],
            stamp(s["sla_target_date"], s["sla_target_time"]), stamp(s["closed_date"], s["closed_time"]),
            date_key(s["open_date"]), time_key(s["open_time"]),
            date_key(s["sla_target_date"]), time_key(s["sla_target_time"]),
            date_key(s["closed_date"]), time_key(s["closed_time"]),
            keys[1], keys[0], keys[2], keys[3],
            s["closure_reason"], s["case_status"], s["on_time"],
        ))
    got = {tuple(_py(v) for v in r) for r in result.new_facts.collect()}
    assert len(got) == len(new)
    assert got == want


def test_same_table_compares_only_what_loads_added(spark, tmp_path):
    # There is no such snapshot, so reading it would fail.
    seeds = {"dim_source": (str(tmp_path / "snapshot"),)}
    one, same, other = [W.Warehouse(str(tmp_path / name), seeds) for name in ("one", "same", "other")]
    for wh, rows in ((one, [(1, "A"), (2, "B"), (2, "B")]), (same, [(2, "B"), (1, "A"), (2, "B")]), (other, [(1, "A"), (1, "A"), (2, "B")])):
        wh.append(spark.createDataFrame(rows, W.TABLE_DDL["dim_source"]), "dim_source")
    assert W.same_table(spark, one, same, "dim_source")
    assert not W.same_table(spark, one, other, "dim_source")
