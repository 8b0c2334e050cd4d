"""Case histories, past and live reports, alerts and merges, against plain restatements."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicstar.operators.history import case_versions, first_moment_after
from civicstar.operators.dedupe import latest_version
from civicstar.plans import history as H
from civicstar.plans import merge as M
from civicstar.plans import staging as ST
from civicstar.plans import warehouse as W
from civicstar.schemas import STATE_COLUMNS
from civicstar.sources.tables import Warehouse, join_path, new_run_dir
from civicstar.streaming import cases as CS
from civicstar.streaming import requests as R

WAVES = (dt.datetime(2018, 1, 1), dt.datetime(2021, 6, 1), dt.datetime(2100, 1, 1))


def preference(row):
    """Sorts a case's versions, the one to prefer first."""
    closed = row["closed_date"], row["closed_time"]
    first = [(v is None, 0 if v is None else -(v.toordinal() if isinstance(v, dt.date) else v)) for v in closed]
    return first + [(row[c] is None, 0 if row[c] is None else row[c]) for c in STATE_COLUMNS]


def stamp(day, millis):
    return None if day is None else dt.datetime.combine(day, dt.time()) + dt.timedelta(milliseconds=millis or 0)


@pytest.fixture(scope="module")
def export(sf_small):
    return os.path.join(sf_small, "intake_rows.parquet")


@pytest.fixture(scope="module")
def landed(spark, export):
    return H.stage_landed(spark, export, new_run_dir(spark, "t-landed")).cache()


@pytest.fixture(scope="module")
def records(landed):
    return [r.asDict() for r in landed.collect()]


def known_states(records):
    """For every case, the moments its known state changed and what it changed to."""
    by_case = defaultdict(list)
    for r in records:
        by_case[r["case_enquiry_id"]].append(r)
    for case, rows in by_case.items():
        states, best = [], None
        for moment in sorted({r["landed_at"] for r in rows}):
            now = min((r for r in rows if r["landed_at"] <= moment), key=preference)
            if best is None or preference(now) != preference(best):
                best = now
                states.append((moment, now))
        yield case, states


def report(records, until):
    """The request report over the rows landed by a moment, computed from scratch."""
    best = {}
    for r in records:
        if r["landed_at"] <= until:
            held = best.get(r["case_enquiry_id"])
            best[r["case_enquiry_id"]] = r if held is None else min(held, r, key=preference)
    groups = defaultdict(list)
    for r in best.values():
        groups[(r["open_date"] and r["open_date"].year, r["source"] or "Not Available")].append(r)
    out = {}
    for key, rows in groups.items():
        hours = [
            (stamp(r["closed_date"], r["closed_time"]) - stamp(r["open_date"], r["open_time"])).total_seconds() / 3600
            for r in rows if r["open_date"] and r["closed_date"]
        ]
        on_time = sum(r["on_time"] == "ONTIME" for r in rows) / len(rows)
        out[key] = (len(rows), sum(r["case_status"] == "CLOSED" for r in rows), pytest.approx(on_time), pytest.approx(sum(hours) / len(hours)) if hours else None)
    return out


def as_dict(rows):
    return {(r.open_year, r.source): (r.request_count, r.closed_count, r.on_time_rate, r.mean_hours_to_close) for r in rows}


def test_history_equals_restatement(landed, records):
    got = defaultdict(list)
    for r in case_versions(landed).collect():
        got[r.case_enquiry_id].append(r.asDict())
    expected = dict(known_states(records))
    assert set(got) == set(expected)
    assert max(map(len, expected.values())) > 1
    for case, states in expected.items():
        versions = sorted(got[case], key=lambda v: v["version"])
        assert [v["version"] for v in versions] == list(range(1, len(states) + 1))
        ends = [moment for moment, _ in states[1:]] + [None]
        for version, (since, state), until in zip(versions, states, ends, strict=True):
            assert (version["valid_from"], version["valid_to"]) == (since, until)
            assert all(version[c] == state[c] for c in STATE_COLUMNS)


def test_open_periods_are_the_latest_versions(landed):
    last = case_versions(landed).where("valid_to IS NULL").select(*STATE_COLUMNS)
    latest = latest_version(landed).select(*STATE_COLUMNS)
    assert last.exceptAll(latest).isEmpty() and latest.exceptAll(last).isEmpty()


def test_history_can_be_continued(landed):
    early = F.col("landed_at") < F.lit(WAVES[1])
    stored = case_versions(landed.where(early)).withColumnRenamed("valid_from", "landed_at").select(*STATE_COLUMNS, "landed_at")
    continued = case_versions(stored.unionByName(landed.where(~early).select(*stored.columns)))
    whole = case_versions(landed)
    assert continued.exceptAll(whole).isEmpty() and whole.exceptAll(continued).isEmpty()


def test_first_moment_after(spark):
    moments = [dt.datetime(2020, 1, 1, 6), dt.datetime(2020, 1, 1, 18), dt.datetime(2020, 1, 9)]
    times = [None, dt.datetime(1999, 1, 1), dt.datetime(2020, 1, 1, 5, 59, 59, 999_999), moments[0], moments[1], dt.datetime(2020, 1, 5), moments[2]]
    rows = spark.createDataFrame(list(enumerate(times)), "id int, at timestamp_ntz")
    found = first_moment_after(rows, F.col("at"), spark.createDataFrame([(m,) for m in moments], "moment timestamp_ntz"), "next")
    expected = [None if at is None else min((m for m in moments if m > at), default=None) for at in times]
    assert [r.next for r in sorted(found.collect())] == expected
    none = first_moment_after(rows, F.col("at"), spark.createDataFrame([], "moment timestamp_ntz"), "next")
    assert {r.next for r in none.collect()} == {None}


def test_past_reports_use_only_what_was_known(landed, records):
    history = case_versions(landed)
    got = defaultdict(list)
    for r in H.reports_as_known(history, landed).collect():
        got[r.as_of].append(r)
    def month_end(moment):
        first = moment.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        return first if first == moment else (first + dt.timedelta(days=32)).replace(day=1)
    moments = sorted({month_end(r["landed_at"]) for r in records})
    assert sorted(got) == moments
    for moment in moments[:: max(len(moments) // 12, 1)] + moments[-1:]:
        assert as_dict(got[moment]) == report(records, moment), moment


def in_waves(spark, export, start, check):
    """Land the export in waves; the stream starts again from its checkpoint for each of them."""
    root = new_run_dir(spark, "t-waves")
    rows = spark.read.parquet(export)
    since = dt.datetime(1900, 1, 1)
    for until in WAVES:
        rows.where((F.col("landed_at") >= F.lit(since)) & (F.col("landed_at") < F.lit(until))).write.mode("append").parquet(join_path(root, "landing"))
        start(join_path(root, "landing"), join_path(root, "checkpoint")).awaitTermination()
        check(until)
        since = until


def test_alerts_are_given_once_at_the_first_overdue_moment(spark, export, records):
    out = new_run_dir(spark, "t-alerts")
    moments = sorted(r[0] for r in spark.read.parquet(export).select("landed_at").distinct().collect())
    expected = {}
    for case, states in known_states(records):
        for moment in moments:
            state = next((s for since, s in reversed(states) if since <= moment), None)
            target = state and stamp(state["sla_target_date"], state["sla_target_time"])
            if target and target < moment and state["case_status"] != "CLOSED":
                expected[case] = (moment, target, state["department"], state["queue"])
                break

    def check(until):
        rows = CS.read_alerts(spark, out).collect()
        assert len(rows) == len({r.case_enquiry_id for r in rows})
        assert {r.case_enquiry_id: tuple(r)[1:] for r in rows} == {c: a for c, a in expected.items() if a[0] < until}

    assert expected
    in_waves(spark, export, lambda landing, ckpt: CS.start_alert_stream(spark, landing, out, ckpt), check)
    # A batch that is replayed gives the same alerts again.
    before = sorted(CS.read_alerts(spark, out).collect())
    last = spark.read.parquet(export).where(F.col("landed_at") >= F.lit(WAVES[1]))
    CS.alert_batch(spark, out, last, 2)
    assert sorted(CS.read_alerts(spark, out).collect()) == before


def test_versions_for_alerts_leave_out_places(spark, landed):
    first = spark.createDataFrame(landed.where("neighborhood > ''").head(1), landed.schema)
    later = F.col("landed_at") + F.expr("INTERVAL 1 DAY")
    rows = first.union(first.withColumns({"neighborhood": F.lit(""), "landed_at": later}))
    assert case_versions(rows).count() == 2
    assert case_versions(rows, CS.ALERT_COLUMNS).count() == 1


def test_live_report_equals_batch_report_after_every_wave(spark, export, records):
    out = new_run_dir(spark, "t-live")

    def check(until):
        known = [r for r in records if r["landed_at"] < until]
        assert as_dict(CS.read_live_report(spark, out).collect()) == report(known, until)

    in_waves(spark, export, lambda landing, ckpt: CS.start_report_stream(spark, landing, out, ckpt), check)


class Stopped(Exception):
    pass


def test_merge_survives_a_stop_before_the_switch(spark, sf_small, export, monkeypatch):
    wh = W.stored_warehouse(spark, sf_small, "t-merge")
    stored = {r.request_id: r for r in W.read_table(spark, wh, W.FACT).collect()}
    silver = ST.stage_rows(spark, export, new_run_dir(spark, "t-merge-staging"))
    dims = W.load_dimensions(spark, wh, silver)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "switch", stop)
        with pytest.raises(Stopped):
            M.merge_facts(spark, wh, silver, dims)
    assert {r.request_id: r for r in W.read_table(spark, wh, W.FACT).collect()} == stored

    merged = sorted(M.merge_facts(spark, wh, silver, dims).collect())
    versions = wh.parts(spark, W.FACT)
    assert sorted(M.merge_facts(spark, wh, silver, dims).collect()) == merged
    assert wh.parts(spark, W.FACT) == versions

    latest = {r.case_enquiry_id: r for r in latest_version(silver).collect()}
    after = {r.request_id: r for r in merged}
    assert len(after) == len(merged)
    changed = 0
    for request_id, old in stored.items():
        new, now = after.pop(request_id), latest.get(old.case_enquiry_id)
        closed = now and stamp(now.closed_date, now.closed_time)
        if closed and (old.close_date is None or closed > old.close_date):
            changed += 1
            assert (new.case_enquiry_id, new.close_date, new.status, new.on_time) == (old.case_enquiry_id, closed, now.case_status, now.on_time)
            assert new.closure_reason == now.closure_reason and new.open_date == now.open_date
        else:
            assert new == old
    assert changed
    known = {r.case_enquiry_id for r in stored.values()}
    added = sorted((c for c in latest if c not in known), key=lambda c: (latest[c].open_date is None, latest[c].open_date or 0, c))
    assert [after[i].case_enquiry_id for i in sorted(after)] == added
    assert sorted(after) == list(range(max(stored) + 1, max(stored) + 1 + len(added)))


def test_merge_writes_only_parts_with_changed_facts(spark, export):
    wh = W.empty_warehouse(spark, "t-merge-parts")
    silver = ST.stage_rows(spark, export, new_run_dir(spark, "t-merge-parts-staging"))
    dims = W.load_dimensions(spark, wh, silver)
    cases = latest_version(silver).orderBy("case_enquiry_id").limit(300).cache()
    opened = cases.withColumns({"closed_date": F.lit(None).cast("date"), "closed_time": F.lit(None).cast("long")})
    half = F.crc32("case_enquiry_id") % 2 == 0
    M.merge_facts(spark, wh, opened.where(half), dims)
    M.merge_facts(spark, wh, opened.where(~half), dims)
    first, second = wh.parts(spark, W.FACT)
    closed = cases.where(half & F.col("closed_date").isNotNull())
    merged = M.merge_facts(spark, wh, closed, dims)
    assert second in wh.parts(spark, W.FACT) and first not in wh.parts(spark, W.FACT)
    assert merged.count() == 300 and merged.where("close_date IS NOT NULL").count() == closed.count()


def test_replay_of_a_half_written_batch(spark, sf_small, export):
    batch = spark.read.parquet(export)
    facts = []
    for stopped in (False, True):
        wh = W.stored_warehouse(spark, sf_small, f"t-half-{stopped}")
        W.load_calendar(spark, wh)
        if stopped:
            # What a load leaves that ends while it writes facts: some files, not named by a version.
            other = W.stored_warehouse(spark, sf_small, "t-half-other")
            R.load_request_batch(spark, other, batch, 0, ST.DEFAULT_LOAD_TIME)
            rows = W.read_table(spark, other, W.FACT)
            wh.write_part(rows.where(F.col("request_id") % 2 == 0), W.FACT)
            members = W.read_table(spark, other, "dim_location")
            wh.write_part(members.where("location_key % 2 = 0"), "dim_location")
        R.load_request_batch(spark, wh, batch, 0, ST.DEFAULT_LOAD_TIME)
        facts.append(sorted(map(tuple, W.read_table(spark, wh, W.FACT).collect()), key=lambda r: r[0]))
    assert facts[0] == facts[1]


def test_named_tables_are_created_and_appended_to(spark, sf_small):
    wh = W.new_database(spark, "t_named_requests", new_run_dir(spark, "t-named"))
    stored = spark.read.parquet(os.path.join(sf_small, "wh_fact_request.parquet"))
    wh.append(stored, W.FACT)
    lines = os.path.join(sf_small, "intake_lines.parquet")
    fact = W.load_lines(spark, wh, lines)
    assert stored.exceptAll(fact).isEmpty()
    silver = ST.stage_lines(spark, lines, new_run_dir(spark, "t-named-silver"))
    new = silver.join(stored, "case_enquiry_id", "left_anti")
    ids = sorted(r[0] for r in spark.table("t_named_requests.fact_request").join(stored, "request_id", "left_anti").select("request_id").collect())
    top = stored.agg(F.max("request_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + new.count()))
    counts = {t: spark.table(f"t_named_requests.{t}").count() for t in W.ALL_TABLES}
    assert (counts["dim_date"], counts["dim_time"]) == (9_497, 86_400)
    W.load_lines(spark, wh, lines)
    assert {t: spark.table(f"t_named_requests.{t}").count() for t in W.ALL_TABLES} == counts
    # The same load into folders gives the same rows.
    folders = W.stored_warehouse(spark, sf_small, "t-named-folders")
    folders.seeds = {W.FACT: folders.seeds[W.FACT]}
    same = W.load_lines(spark, folders, lines)
    assert same.exceptAll(fact).isEmpty() and same.count() == fact.count()
