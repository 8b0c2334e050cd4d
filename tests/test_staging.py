"""Staging: golden CSV lines, and silver compared with a row-by-row restatement of the rules."""

import csv
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicstar.plans import staging as ST
from civicstar.schemas import SILVER_COLUMNS
from civicstar.sources.tables import new_run_dir

from . import brute_force as BF

# A made-up export: two headers, a blank-everything row, padded and mixed-case values,
# a bad timestamp and a short row.
GOLDEN_CSV = """case_enquiry_id,open_dt,sla_target_dt,closed_dt,on_time,case_status,closure_reason,case_title,subject,reason,type,queue,department,unused_13,unused_14,location,fire_district,pwd_district,city_council_district,police_district,neighborhood,neighborhood_services_district,ward,precinct,location_street_name,location_zipcode,latitude,longitude,unused_28,source
1001,2024-01-15 08:30:05,2024-01-17 08:30:05,2024-01-16 00:00:00,ontime,Closed,Case Resolved,Pothole,Public Works,Highway,Pothole Repair,North,PWD,,,12 Main St,3,1A,2,A1,Downtown,4,Ward 3,0306,12 Main St,2108,42.3594,-71.0587,,Phone
1002,2024-02-29 23:59:59,,,overdue,Open,,Pothole,Public Works,Highway,Pothole Repair,North,BTD,,,Elm St,03,10AB,2,E13X,Hillside,13,03,1102,INTERSECTION Elm St & Oak Ave,02119,42.35940005,-71.05870005,,app
1003,,,,,,,,,,,,,,,,,,,,,,,,,,,,,
1004,2014-12-31 12:00:00,2015-01-01 12:00:00,2015-01-02 09:00:00,overdue,Closed,"Noted, no action",Graffiti,Property,Graffiti,Removal,,PROP,,,Pine St,n/a,,5,unknown,,7,Ward 12,,INTERSECTION Pine St,,,,,App
CASE_ENQUIRY_ID,open_dt,sla_target_dt,closed_dt,on_time,case_status,closure_reason,case_title,subject,reason,type,queue,department,unused_13,unused_14,location,fire_district,pwd_district,city_council_district,police_district,neighborhood,neighborhood_services_district,ward,precinct,location_street_name,location_zipcode,latitude,longitude,unused_28,source
1005, 2024-01-15 09:00:00 ,,,ONTIME,open,, pothole ,public works,highway,pothole repair,north,pwd,,,12 main st,3,1a,2,a1,downtown,4,3,0306, 12 main st ,02108,42.35940000,-71.0587,, phone
1006,15/01/2024,,,ontime,Open,,Pothole,Public Works,Highway,Pothole Repair,North,PWD,,,12 Main St,3,1A,2,A1,Downtown,4,Ward 3,0306,12 Main St,2108,42.3594,-71.0587,,Phone
1007,2024-01-15 10:00:00,short
"""


def golden_lines(spark, extra=()):
    lines = GOLDEN_CSV.splitlines() + list(extra)
    rows = [("golden.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "landing_file string, line_no bigint, line string")


def write_lines(spark, df):
    path = os.path.join(new_run_dir(spark, "test-lines"), "lines")
    df.write.parquet(path)
    return path


def test_golden_csv(spark):
    extra = ["", "\r", '1008,2024-01-15 10:00:00,,,ontime,Open,"a ""quoted"", note",T,S,R,Ty,Q,D,,,L,1,1A,1,A1,N,1,1,0001,1 A St,02100,42.1,-71.1,,Web\r']
    path = write_lines(spark, golden_lines(spark, extra))
    classified = ST.classify_lines(spark, path)
    kinds = dict(classified.groupBy("record_kind").count().collect())
    assert kinds == {"silver": 6, "header": 2, "rejected": 2, "empty": 2}
    rejects = {r.line_no: r.reason for r in ST.line_rejects(classified).collect()}
    assert rejects == {8: "open_dt", 9: "field_count"}

    out = new_run_dir(spark, "test-golden")
    silver = ST.stage_lines(spark, path, out, load_time=dt.datetime(2024, 6, 1))
    assert silver.columns == list(SILVER_COLUMNS)
    rows = {r.case_enquiry_id: r for r in silver.collect()}
    assert set(rows) == {"1001", "1002", "1003", "1004", "1005", "1008"}
    r = rows["1001"]
    assert (r.open_date, r.open_time) == (dt.date(2024, 1, 15), 30605000)
    assert r.on_time == "ONTIME" and r.source == "PHONE" and r.location_zipcode == "02108"
    assert r.closure_reason == "Case Resolved" and r.created_by == "system" and r.modified_by == ""
    assert r.db_modified_datetime is None and r.process_id == 1
    assert rows["1004"].closure_reason == "Noted, no action"
    assert rows["1005"].case_title == "POTHOLE" and rows["1005"].open_time == 32400000
    assert rows["1003"].source is None and rows["1003"].open_date is None
    assert rows["1008"].closure_reason == 'a "quoted", note' and rows["1008"].source == "WEB"
    # The law: silver + rejects + headers + empty lines = lines.
    assert 6 + 2 + 2 + 2 == classified.count()


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_files(spark, tmp_path, multi_line):
    # Made-up export file: the golden lines plus a note whose quoted line break spans two lines.
    broken = (
        '1009,2024-01-15 10:00:00,,,ontime,Open,"first line\nsecond line",T,S,R,Ty,Q,D,,,L,1,1A,1,'
        "A1,N,1,1,0001,1 A St,02100,42.1,-71.1,,Web"
    )
    (tmp_path / "export_1.csv").write_text(GOLDEN_CSV + broken + "\n")
    staged = ST.stage_csv_files(
        spark, str(tmp_path), new_run_dir(spark, "t-files"), multi_line=multi_line
    )
    silver = {r.case_enquiry_id: r for r in staged.silver().collect()}
    rejects = sorted(r.reason for r in staged.quarantine().collect())
    assert {"1001", "1002", "1003", "1004", "1005"} <= set(silver)
    assert all(r.landing_file == "export_1.csv" for r in staged.quarantine().collect())
    if multi_line:
        assert silver["1009"].closure_reason == "first line\nsecond line"
        assert rejects == ["field_count", "open_dt"]
    else:
        # Read line by line, the broken note gives two short records.
        assert "1009" not in silver
        assert rejects == ["field_count", "field_count", "field_count", "open_dt"]


def test_strict_mode_names_the_record(spark):
    path = write_lines(spark, golden_lines(spark))
    out = new_run_dir(spark, "test-strict")
    with pytest.raises(ST.RejectedRecordError, match="golden.csv line 8: open_dt"):
        ST.stage_lines(spark, path, out, strict=True)
    from civicstar.sources.tables import path_exists

    assert not path_exists(spark, out + "/staged")
    # Without the bad records the same job writes silver.
    clean = golden_lines(spark).filter(~F.col("line_no").isin(8, 9))
    staged = ST.stage_lines(spark, write_lines(spark, clean), out, strict=True)
    assert path_exists(spark, out + "/staged") and staged.count() == 5


def _pandas_silver(rows: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in rows.to_dict("records"):
        rec = {k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for k, v in rec.items()}
        if BF.is_header(rec) or BF.reason(rec) is not None:
            continue
        s = BF.silver(rec)
        out.append(tuple(s[c] for c in SILVER_COLUMNS if c in s))
    return out


def _normalize(rows):
    return sorted((tuple("\0NULL" if v is None else str(v) for v in r) for r in rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parquet_staging_matches_row_rules(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "intake_rows.parquet")
    bronze = pd.read_parquet(path)
    bronze.columns = list(BF.FIELDS) + list(bronze.columns[30:])
    expected = _pandas_silver(bronze)
    silver = ST.stage_rows(spark, path, new_run_dir(spark, "test-parquet"))
    cols = [c for c in SILVER_COLUMNS if c not in (
        "db_created_datetime", "db_modified_datetime", "created_by", "modified_by", "process_id")]
    got = [tuple(r) for r in silver.select(*cols).collect()]
    assert _normalize(got) == _normalize(expected)

    classified = ST.classify_rows(spark, path)
    reasons = dict(
        ((r.landing_file, r.case_enquiry_id), r.reason) for r in ST.row_rejects(classified).collect()
    )
    want = {}
    for rec in bronze.to_dict("records"):
        rec = {k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for k, v in rec.items()}
        if not BF.is_header(rec) and BF.reason(rec):
            want[(rec["landing_file"], rec["case_enquiry_id"])] = BF.reason(rec)
    assert reasons == want


def test_csv_staging_matches_python_csv(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "intake_lines.parquet")
    lines = pd.read_parquet(path)
    expected, kinds = [], {"empty": 0, "header": 0, "rejected": 0, "silver": 0}
    for line in lines["line"]:
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            kinds["empty"] += 1
            continue
        fields = next(csv.reader([text]))
        rec = dict(zip(BF.FIELDS, [f if f != "" else None for f in fields] + [None] * 30))
        if fields and fields[0].lower() == "case_enquiry_id":
            kinds["header"] += 1
        elif len(fields) != 30 or BF.reason(rec):
            kinds["rejected"] += 1
        else:
            kinds["silver"] += 1
            s = BF.silver(rec)
            expected.append(tuple(s[c] for c in SILVER_COLUMNS if c in s))
    classified = ST.classify_lines(spark, path)
    got_kinds = dict(classified.groupBy("record_kind").count().collect())
    assert {k: v for k, v in kinds.items() if v} == got_kinds
    cols = [c for c in SILVER_COLUMNS if c not in (
        "db_created_datetime", "db_modified_datetime", "created_by", "modified_by", "process_id")]
    got = [tuple(r) for r in ST.S.to_silver(classified).select(*cols).collect()]
    assert _normalize(got) == _normalize(expected)


def test_csv_files_flag_field_count_with_pruning_enabled(spark, tmp_path):
    # Made-up file: one good record, one short and one long record.
    good = GOLDEN_CSV.splitlines()[1]
    (tmp_path / "e.csv").write_text("\n".join([good, "1010,2024-01-15 10:00:00,short", good.replace("1001", "1011") + ",extra"]) + "\n")
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "true")
    try:
        staged = ST.stage_csv_files(spark, str(tmp_path), new_run_dir(spark, "t-prune"))
        assert sorted(r.reason for r in staged.quarantine().collect()) == ["field_count", "field_count"]
        assert [r.case_enquiry_id for r in staged.silver().collect()] == ["1001"]
        assert spark.conf.get("spark.sql.csv.parser.columnPruning.enabled") == "true"
    finally:
        spark.conf.unset("spark.sql.csv.parser.columnPruning.enabled")


def test_many_small_files_share_tasks(spark, tmp_path):
    line = "101,2020-01-01 10:00:00" + "," * 28
    for i in range(200):
        (tmp_path / f"landing_file=f{i}").mkdir()
        (tmp_path / f"landing_file=f{i}" / "part.csv").write_text(line + "\n")
    out = new_run_dir(spark, "t-small-files")
    silver = ST.stage_csv_files(spark, str(tmp_path), out, multi_line=True).silver()
    assert silver.count() == 200
    # Each task writes one file.
    assert len(silver.inputFiles()) <= spark.sparkContext.defaultParallelism
