"""Silver-based reports, layouts and models checked against brute force, exact counts or laws."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicstar.plans import layout, models, quality, reports, staging as ST
from civicstar.schemas import SILVER_COLUMNS
from civicstar.sources.tables import new_run_dir

from .oracle import duckdb_rows


def _py(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.fixture(scope="module")
def silver_rows(spark, sf_mid):
    silver = ST.stage_rows(spark, os.path.join(sf_mid, "intake_rows.parquet"), new_run_dir(spark, "t-q"))
    return [tuple(_py(v) for v in r) for r in silver.collect()]


def _nulls_last(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_dedupe_matches_brute_force(spark, sf_mid, silver_rows):
    idx = {c: i for i, c in enumerate(SILVER_COLUMNS)}
    best = {}
    for r in set(silver_rows):
        cd, ct = r[idx["closed_date"]], r[idx["closed_time"]]
        key = (
            (cd is None, -(cd.toordinal()) if cd else 0),
            (ct is None, -ct if ct is not None else 0),
            _nulls_last(tuple(v for c, v in zip(SILVER_COLUMNS, r) if c not in ("closed_date", "closed_time"))),
        )
        cur = best.get(r[0])
        if cur is None or key < cur[0]:
            best[r[0]] = (key, r)
    got = {r[0]: tuple(_py(v) for v in r) for r in quality.dedupe_requests(spark, sf_mid).collect()}
    assert set(got) == set(best)
    for case, (_, row) in best.items():
        assert got[case] == row, case


def test_duplicate_case_report(spark, sf_mid, silver_rows):
    idx = {c: i for i, c in enumerate(SILVER_COLUMNS)}
    rows, versions, closed = Counter(), defaultdict(set), Counter()
    for r in silver_rows:
        rows[r[0]] += 1
        versions[r[0]].add(r)
        closed[r[0]] += r[idx["case_status"]] == "CLOSED"
    want = {c: (n, len(versions[c]), closed[c]) for c, n in rows.items() if n > 1}
    got = {r.case_enquiry_id: (r.rows, r.versions, r.closed_rows) for r in quality.duplicate_case_report(spark, sf_mid).collect()}
    assert got == want


def test_null_profile(spark, sf_mid, silver_rows):
    got = {r.column_name: (r.null_rows, r.rows) for r in quality.silver_null_profile(spark, sf_mid).collect()}
    assert list(got) == list(SILVER_COLUMNS)
    for i, c in enumerate(SILVER_COLUMNS):
        assert got[c] == (sum(r[i] is None for r in silver_rows), len(silver_rows)), c
    assert got["modified_by"][0] == 0


def test_closure_reason_summary(spark, sf_mid, silver_rows):
    from .brute_force import BLANK

    idx = {c: i for i, c in enumerate(SILVER_COLUMNS)}
    rows, cases = Counter(), defaultdict(set)
    for r in silver_rows:
        text = r[idx["closure_reason"]]
        if text is None:
            continue
        head = text.split(".", 1)[0].strip(BLANK).upper()
        rows[head] += 1
        cases[head].add(r[0])
    got = {r.head: (r.rows, r.cases) for r in quality.closure_reason_summary(spark, sf_mid).collect()}
    assert got == {h: (n, len(cases[h])) for h, n in rows.items()}


def test_stale_open_cases(spark, sf_mid):
    latest = {r.case_enquiry_id: r for r in quality.dedupe_requests(spark, sf_mid).collect()}
    fact = pd.read_parquet(os.path.join(sf_mid, "wh_fact_request.parquet"))
    want = set()
    for rec in fact.to_dict("records"):
        v = latest.get(rec["case_enquiry_id"])
        if rec["status"] != "CLOSED" and v is not None and v.case_status == "CLOSED":
            want.add((rec["request_id"], rec["case_enquiry_id"], rec["status"], v.closed_date))
    got = {
        (r.request_id, r.case_enquiry_id, r.stored_status, r.latest_closed_date)
        for r in quality.stale_open_cases(spark, sf_mid).collect()
    }
    assert got == want and want


def test_staging_laws(spark, sf_mid):
    recon = quality_rows = ST.intake_reconciliation(spark, sf_mid).collect()
    assert all(r.header_rows + r.rejected + r.silver_rows == r.rows for r in recon)
    staged = ST.stage_rows_tables(
        spark, os.path.join(sf_mid, "intake_rows.parquet"), new_run_dir(spark, "t-recon")
    ).silver(keep=("landing_file", "landed_at")).collect()
    late = Counter(
        r.landing_file for r in staged
        if r.open_date is not None and (r.landed_at.date() - r.open_date).days > 7
    )
    assert {r.landing_file: r.late_rows for r in recon if r.late_rows} == dict(late)
    total = sum(r.rows for r in quality_rows)
    assert total == spark.read.parquet(os.path.join(sf_mid, "intake_rows.parquet")).count()
    summary = ST.landing_file_summary(spark, sf_mid).collect()
    assert all(r.header_records + r.empty_lines + r.rejected + r.silver_rows == r.lines for r in summary)
    rejects = {r.reason: r.rejects for r in ST.reject_counts_by_reason(spark, sf_mid).collect()}
    assert sum(rejects.values()) == sum(r.rejected for r in summary)
    assert set(rejects) <= set(ST.S.REJECT_REASONS)


def test_late_arrival_report(spark, sf_mid):
    silver = ST.stage_rows_tables(
        spark, os.path.join(sf_mid, "intake_rows.parquet"), new_run_dir(spark, "t-late")
    ).silver(keep=("landed_at",)).filter(F.col("open_date").isNotNull()).collect()
    import datetime as dt

    want = defaultdict(lambda: [0, 0, None])
    for r in silver:
        opened = dt.datetime.combine(r.open_date, dt.time()) + dt.timedelta(milliseconds=r.open_time or 0)
        days = (r.landed_at - opened).total_seconds() / 86400
        m = r.landed_at.date().replace(day=1)
        w = want[m]
        w[0] += 1
        w[1] += days > 7
        w[2] = days if w[2] is None else max(w[2], days)
    got = {r.landing_month: (r.rows, r.late_rows, round(r.max_lateness_days, 6)) for r in quality.late_arrival_report(spark, sf_mid).collect()}
    assert got == {m: (a, b, round(c, 6)) for m, (a, b, c) in want.items()}


def test_percentiles_within_allowed_error(spark, sf_mid):
    got = {r.type: r for r in reports.close_time_percentiles_by_type(spark, sf_mid).collect()}
    sql = """
      SELECT d.type, date_diff('microsecond',
        CAST(f.open_date AS TIMESTAMP) + CASE WHEN f.open_time_key >= 0 THEN to_seconds(
          f.open_time_key // 10000 * 3600 + f.open_time_key % 10000 // 100 * 60 + f.open_time_key % 100)
          ELSE INTERVAL 0 SECOND END, f.close_date) / 3600000000.0 AS h
      FROM wh_fact_request f LEFT JOIN wh_request_dtl d USING (request_dtl_key)
      WHERE f.close_date IS NOT NULL"""
    _, rows = duckdb_rows(sf_mid, sql)
    by_type = defaultdict(list)
    for t, h in rows:
        by_type[t].append(h)
    import math

    assert set(got) == set(by_type)
    for t, hs in by_type.items():
        hs.sort()
        n = len(hs)
        assert got[t].closed == n
        for q, v in ((0.5, got[t].p50_hours), (0.9, got[t].p90_hours)):
            lo = hs[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = hs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi, (t, q, lo, v, hi)


def test_distinct_locations_within_five_percent(spark, sf_mid):
    got = {r.month: r.locations for r in reports.distinct_locations_by_month_approx(spark, sf_mid).collect()}
    _, rows = duckdb_rows(sf_mid, """
        SELECT CAST(date_trunc('month', open_date) AS DATE), count(DISTINCT location_key)
        FROM wh_fact_request WHERE location_key <> -1 GROUP BY 1""")
    want = dict(rows)
    assert set(got) == set(want)
    for m, n in want.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def _auc(pairs):
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    import bisect

    wins = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_predict_late_closure_held_out_auc(spark, sf_mid):
    scored = models.predict_late_closure(spark, sf_mid).collect()
    assert scored and all(r.request_id % 5 == 0 for r in scored)
    assert all(0.0 <= r.score <= 1.0 for r in scored)
    closed_held_out = spark.read.parquet(os.path.join(sf_mid, "wh_fact_request.parquet")).filter(
        (F.col("status") == "CLOSED") & (F.col("request_id") % 5 == 0)
    ).count()
    assert len(scored) == closed_held_out
    assert _auc([(r.score, r.label) for r in scored]) >= 0.6


def test_overdue_rates_of_members(spark):
    rows = [("app", "a", 1), ("app", None, 0), ("phone", "a", 1), (None, "b", 0), (None, None, 1)]
    train = spark.createDataFrame(rows, "source string, type string, label int")
    counts = models.count_overdue(train, ["source", "type"])
    found = {(r.feature, r.value): (r.requests, r.overdue) for r in counts.collect()}
    assert found == {
        ("source", "app"): (2, 1), ("source", "phone"): (1, 1), ("source", None): (2, 1),
        ("type", "a"): (2, 2), ("type", "b"): (1, 0), ("type", None): (2, 1),
    }
    new = spark.createDataFrame([("app",), (None,), ("mail",)], "source string")
    rates = {r.source: r.te_source for r in models.target_encode(new, counts, "source", 0.6).collect()}
    assert rates == {"app": pytest.approx(13 / 22), None: pytest.approx(13 / 22), "mail": 0.6}


def test_forecast_covers_every_type_and_day(spark, sf_mid):
    out = models.forecast_daily_requests(spark, sf_mid)
    rows = out.collect()
    types = {r.type for r in rows}
    days = {r.day for r in rows}
    assert len(days) == models.HORIZON_DAYS and len(rows) == len(types) * len(days)
    assert all(r.forecast_requests >= 0 for r in rows)


def test_partitioned_fact_prunes_by_year(spark, sf_mid):
    summary = {r.open_year: r for r in layout.write_partitioned_fact(spark, sf_mid).collect()}
    fact = spark.read.parquet(os.path.join(sf_mid, "wh_fact_request.parquet"))
    want = {r[0]: r[1] for r in fact.groupBy(F.year("open_date")).count().collect()}
    assert {y: r.rows for y, r in summary.items()} == want
    path = os.path.join(new_run_dir(spark, "t-layout"), "fact")
    layout.write_partitioned(fact, path, ["open_date", "request_id"])
    back = spark.read.parquet(path)
    assert back.drop("open_year").exceptAll(fact).isEmpty() and fact.exceptAll(back.drop("open_year")).isEmpty()
    plan = back.filter(F.col("open_year") == 2017)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(open_year" in plan and "= 2017" in plan


def test_clustered_fact_reads_few_files_for_either_filter(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    rows = layout.fact_with_neighborhood(spark, sf)
    table = layout.write_clustered(rows, os.path.join(new_run_dir(spark, "t-clustered"), "fact"))
    assert table.exceptAll(rows).isEmpty() and rows.exceptAll(table).isEmpty()
    counts = {"open_month": Counter(), "neighborhood": Counter()}
    for day, name in rows.select("open_date", "neighborhood").collect():
        counts["open_month"][f"{day:%Y-%m}"] += 1
        counts["neighborhood"][name] += 1
    found = layout.files_by_filter(table).collect()
    assert {(r.filter_column, r.filter_value): r.matching_rows for r in found} == {(c, v): n for c, own in counts.items() for v, n in own.items()}
    whole = rows.count()
    for r in found:
        assert r.files >= 64
        assert r.matching_rows / whole <= r.files_read / r.files + 0.05
        assert r.files_read / r.files <= r.matching_rows / whole + 0.35, r
    empty = layout.write_clustered(rows.limit(0), os.path.join(new_run_dir(spark, "t-clustered"), "fact"))
    assert layout.files_by_filter(empty).count() == 0


def _daily_counts(sf):
    fact = pd.read_parquet(os.path.join(sf, "wh_fact_request.parquet"))
    dtl = pd.read_parquet(os.path.join(sf, "wh_request_dtl.parquet"))[["request_dtl_key", "type"]]
    rows = fact.merge(dtl, on="request_dtl_key", how="left")
    return rows.groupby(["type", "open_date"]).size().to_dict(), sorted(set(rows["type"]))


def test_forecast_matches_level_times_weekday_factor(spark, sf_mid):
    import datetime as dt

    counts, types = _daily_counts(sf_mid)
    last = max(d for (_, d) in counts)
    first = min(d for (_, d) in counts)
    weights = {last - dt.timedelta(days=k): 0.5 ** (k / models.HALF_LIFE_DAYS) for k in range((last - first).days + 1)}
    whole = sum(weights.values())
    mean = sum(n * weights[d] for (t, d), n in counts.items()) / whole
    factor = {}
    for w in range(7):
        requests = sum(n * weights[d] for (t, d), n in counts.items() if d.weekday() == w)
        factor[w] = requests / sum(x for d, x in weights.items() if d.weekday() == w) / mean
    got = {(r.type, r.day): r.forecast_requests for r in models.forecast_daily_requests(spark, sf_mid).collect()}
    assert len(got) == len(types) * models.HORIZON_DAYS
    for t in types:
        level = sum(n * weights[d] for (tt, d), n in counts.items() if tt == t) / whole
        for h in range(1, models.HORIZON_DAYS + 1):
            day = last + dt.timedelta(days=h)
            assert abs(got[(t, day)] - level * factor[day.weekday()]) < 1e-9, (t, day)


def test_forecast_backtest_beats_naive(spark, data_dir):
    """Held out: forecast the last four weeks from the history before them, and compare with
    the naive forecast that repeats the same weekday of the last history week."""
    import datetime as dt

    sf = os.path.join(data_dir, "sf0.1")
    counts, types = _daily_counts(sf)
    last = max(d for (_, d) in counts)
    cut = last - dt.timedelta(days=models.HORIZON_DAYS)
    fc = {(r.type, r.day): r.forecast_requests for r in models.forecast_daily_requests(spark, sf, until=str(cut)).collect()}
    err_fc = err_naive = 0.0
    for t in types:
        for h in range(1, models.HORIZON_DAYS + 1):
            day = cut + dt.timedelta(days=h)
            actual = counts.get((t, day), 0)
            same_weekday = cut - dt.timedelta(days=(cut.weekday() - day.weekday()) % 7)
            err_fc += abs(fc[(t, day)] - actual)
            err_naive += abs(counts.get((t, same_weekday), 0) - actual)
    assert err_fc < err_naive, (err_fc, err_naive)
