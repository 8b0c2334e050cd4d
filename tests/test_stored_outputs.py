"""Audits and stored tables compared value by value with plain restatements."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from civicstar.operators import dimensions as D
from civicstar.plans import layout, quality
from civicstar.plans import staging as ST
from civicstar.plans import warehouse as W
from civicstar.sources.tables import new_run_dir


def test_dimension_audit_finds_repeats(spark, sf_small, tmp_path):
    for spec in D.MEMBER_DIMENSIONS:
        name = quality.STORED_DIMENSIONS[spec.name]
        members = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        if name == "wh_source":  # one member twice, one under a second key, and none for unknown
            known = members.where("source_key > 0")
            first, second = (r.source_key for r in known.orderBy("source_key").take(2))
            other_key = known.where(F.col("source_key") == second).withColumn("source_key", F.lit(9_999).cast("long"))
            members = known.union(known.where(F.col("source_key") == first)).union(other_key)
        members.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.dimension: tuple(r)[1:] for r in quality.dimension_key_audit(spark, str(tmp_path)).collect()}
    for spec in D.MEMBER_DIMENSIONS:
        name = quality.STORED_DIMENSIONS[spec.name]
        rows = spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect()
        keys = Counter(r[spec.key] for r in rows)
        natural = Counter(tuple(r[c] for c in spec.natural_key) for r in rows)
        repeats = [sum(n > 1 for n in counts.values()) for counts in (keys, natural)]
        assert found[name] == (len(rows), max(keys), -1 in keys, *repeats)
    assert found["wh_source"][2:] == (False, 1, 2)


def test_partitioned_silver_holds_every_row_in_its_year(spark, sf_small):
    silver = ST.stage_requests_parquet(spark, sf_small)
    path = os.path.join(new_run_dir(spark, "t-years"), "silver")
    layout.write_partitioned(silver, path, ["open_date", "case_enquiry_id"])
    stored = spark.read.parquet(path)
    assert stored.where("open_year IS DISTINCT FROM year(open_date)").isEmpty()
    assert Counter(map(tuple, stored.select(silver.columns).collect())) == Counter(map(tuple, silver.collect()))
    years = defaultdict(list)
    for r in silver.select("open_date", "case_enquiry_id").collect():
        years[r.open_date and r.open_date.year].append(r.case_enquiry_id)
    report = {r.open_year: (r.rows, r.distinct_cases) for r in layout.write_partitioned_silver(spark, sf_small).collect()}
    assert report == {year: (len(ids), len(set(ids))) for year, ids in years.items()}


def test_stored_quarantine_equals_classified_rejects(spark, sf_mid):
    lines, rows = (os.path.join(sf_mid, f"{name}.parquet") for name in ("intake_lines", "intake_rows"))
    for stored, expected in (
        (ST.quarantine_rejects(spark, sf_mid), ST.line_rejects(ST.classify_lines(spark, lines))),
        (ST.quarantine_rejects_parquet(spark, sf_mid), ST.row_rejects(ST.classify_rows(spark, rows))),
    ):
        found = Counter(map(tuple, stored.select(expected.columns).collect()))
        assert found and found == Counter(map(tuple, expected.collect()))


def test_backfill_with_an_empty_first_load(spark, sf_small):
    once = W.incremental_warehouse_load(spark, sf_small)
    twice = W.backfill_in_two_loads(spark, sf_small, split="1990-01-01")
    assert Counter(map(tuple, twice.select(once.columns).collect())) == Counter(map(tuple, once.collect()))
