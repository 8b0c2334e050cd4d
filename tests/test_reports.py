"""Reports and audits compared with their DuckDB statements on the stored star schema."""

import pytest

from civicstar.plans import quality, reports

from .oracle import assert_same

CASES = [
    (reports.request_report, reports.REQUEST_REPORT_SQL),
    (reports.monthly_requests_by_source, reports.MONTHLY_REQUESTS_BY_SOURCE_SQL),
    (reports.requests_by_neighborhood_month, reports.REQUESTS_BY_NEIGHBORHOOD_MONTH_SQL),
    (reports.on_time_rate_by_department, reports.ON_TIME_RATE_BY_DEPARTMENT_SQL),
    (reports.sla_breach_by_queue, reports.SLA_BREACH_BY_QUEUE_SQL),
    (reports.request_rollup_by_area, reports.REQUEST_ROLLUP_BY_AREA_SQL),
    (reports.top_request_types_by_neighborhood, reports.TOP_REQUEST_TYPES_BY_NEIGHBORHOOD_SQL),
    (reports.hourly_request_profile, reports.HOURLY_REQUEST_PROFILE_SQL),
    (reports.source_mix_by_year, reports.SOURCE_MIX_BY_YEAR_SQL),
    (reports.open_backlog_by_day, reports.OPEN_BACKLOG_BY_DAY_SQL),
    (reports.overdue_open_requests_as_of, reports.OVERDUE_OPEN_REQUESTS_AS_OF_SQL),
    (reports.open_case_aging, reports.OPEN_CASE_AGING_SQL),
    (reports.requests_by_grid_cell, reports.REQUESTS_BY_GRID_CELL_SQL),
    (reports.monthly_volume_change_by_type, reports.MONTHLY_VOLUME_CHANGE_BY_TYPE_SQL),
    (reports.top_streets, reports.TOP_STREETS_SQL),
    (reports.sla_target_hours_by_type, reports.SLA_TARGET_HOURS_BY_TYPE_SQL),
    (reports.repeat_requests_same_location, reports.REPEAT_REQUESTS_SAME_LOCATION_SQL),
    (reports.star_view, reports.STAR_VIEW_SQL),
    (quality.unknown_key_rate, quality.UNKNOWN_KEY_RATE_SQL),
    (quality.fact_referential_check, quality.FACT_REFERENTIAL_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_report_matches_sql(spark, data_dir, scale, job, sql):
    import os

    sf = os.path.join(data_dir, scale)
    assert_same(job(spark, sf), sf, sql)


def test_reports_on_odd_tables(spark, data_dir):
    import os

    sf = os.path.join(data_dir, "odd")
    for job, sql in CASES[:8]:
        assert_same(job(spark, sf), sf, sql)


def test_reports_on_an_empty_fact(spark, tmp_path, data_dir):
    """Made-up warehouse folder: the stored dimensions with an empty fact table."""
    import os
    import shutil

    src = os.path.join(data_dir, "sf0.001")
    for name in ("wh_source", "wh_request_dtl", "wh_location", "wh_location_dtl"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    fact = spark.read.parquet(os.path.join(src, "wh_fact_request.parquet")).limit(0)
    fact.write.parquet(str(tmp_path / "wh_fact_request.parquet"))
    empty = str(tmp_path)
    for job, _ in CASES:
        if job is reports.open_backlog_by_day:
            assert job(spark, empty).count() == 0
            continue
        rows = job(spark, empty).collect()
        if job is quality.unknown_key_rate:
            assert all(r.rows == 0 and r.unknown_share is None for r in rows)
        elif job is not reports.request_rollup_by_area:
            assert rows == [], job.__name__
