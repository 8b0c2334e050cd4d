"""Replayed rejects, on single values and on whole exports."""

from __future__ import annotations

import os

from civicstar.operators import staging as S
from civicstar.plans import replay as R
from civicstar.plans import staging as ST
from civicstar.sources.tables import Warehouse, new_run_dir

TIMES = {
    "2024-01-05 10:00:00": "2024-01-05 10:00:00",
    " 2024-1-5T9:8:7\t": "2024-01-05 09:08:07",
    "20240105 101112": "2024-01-05 10:11:12",
    "2023-02-31 10:00:00": "2023-02-28 10:00:00",
    "2024-02-30 24:00:00": "2024-03-01 00:00:00",
    "20231231T240000": "2024-01-01 00:00:00",
    "2024-4-31T24:0:0": "2024-05-01 00:00:00",
    **{t: t for t in ("2024-13-01 10:00:00", "2024-01-32 10:00:00", "2024-01-00 10:00:00", "15/01/2024", "N/A", "2024-01-05", "24-01-05 10:00:00", "2024015 101112")},
    None: None,
}
STILL_WRONG = {"2024-01-05 24:00:01": "2024-01-05 24:00:01", "2024-01-05 10:60:00": "2024-01-05 10:60:00"}


def test_mended_times(spark):
    wanted = TIMES | STILL_WRONG
    rows = spark.createDataFrame([(t,) for t in wanted], "t string")
    assert [r[0] for r in rows.select(R.mend_time("t")).collect()] == list(wanted.values())


def test_replay_moves_rows_from_quarantine_to_silver(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        path = os.path.join(data_dir, scale, "intake_rows.parquet")
        wh = Warehouse(new_run_dir(spark, "t-replay"))
        R.store_export(spark, wh, path)
        silver, rejected = R.silver(spark, wh).count(), R.quarantine(spark, wh)
        staged = ST.classify_rows(spark, path)
        assert rejected.count() == staged.where(f"record_kind = '{S.KIND_REJECTED}'").count()
        before = rejected.count()
        landed = {str(r.record) for r in rejected.collect()}
        gained = R.replay(spark, wh)
        left = R.quarantine(spark, wh)
        assert gained.count() > 0 or scale == "odd"
        assert gained.count() + left.count() == before
        assert R.silver(spark, wh).count() == silver + gained.count()
        assert left.where("reject_reason is null").count() == 0
        assert {str(r.record) for r in left.collect()} <= landed
        assert R.replay(spark, wh).count() == 0
        assert R.silver(spark, wh).count() == silver + gained.count()
