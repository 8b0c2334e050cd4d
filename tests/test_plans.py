"""Plan checks: Spark-native execution, no pairwise joins, no one-task windows over rows."""

import os

import pytest

from civicstar.operators import dimensions as D
from civicstar.operators.dedupe import unseen_cases, version_rank
from civicstar.plans import models, quality, reports, staging as ST
from civicstar.sources.tables import new_run_dir

# Reports whose only un-partitioned window runs over bounded, already-aggregated rows:
# one row per day of the open-date range, and the twenty rows of a top-k.
BOUNDED_GLOBAL_WINDOW = {"open_backlog_by_day", "top_streets"}

LAZY_JOBS = [
    reports.request_report, reports.monthly_requests_by_source, reports.requests_by_neighborhood_month,
    reports.on_time_rate_by_department, reports.sla_breach_by_queue, reports.request_rollup_by_area,
    reports.top_request_types_by_neighborhood, reports.hourly_request_profile, reports.source_mix_by_year,
    reports.open_backlog_by_day, reports.overdue_open_requests_as_of, reports.open_case_aging,
    reports.requests_by_grid_cell, reports.monthly_volume_change_by_type, reports.top_streets,
    reports.close_time_percentiles_by_type, reports.distinct_locations_by_month_approx,
    reports.sla_target_hours_by_type, reports.repeat_requests_same_location, reports.star_view,
    quality.unknown_key_rate, quality.fact_referential_check, quality.dedupe_requests,
    quality.duplicate_case_report, quality.closure_reason_summary, quality.stale_open_cases,
    models.forecast_daily_requests, ST.reject_counts_by_reason, ST.landing_file_summary,
    ST.intake_reconciliation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_is_spark_native(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (job.__name__, bad)
    if job.__name__ not in BOUNDED_GLOBAL_WINDOW:
        # A single-partition exchange is only allowed under a global aggregate, which receives
        # one partial result per task rather than rows.
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                above = lines[i - 1]
                assert "Aggregate" in above, (job.__name__, above)


def test_staging_plan_has_no_shuffle(spark, sf_small):
    classified = ST.classify_rows(spark, os.path.join(sf_small, "intake_rows.parquet"))
    plan = _plan(classified)
    # The only exchange allowed is the round-robin spread of a single-task scan.
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "RoundRobinPartitioning" in line, line


def test_numbering_uses_a_range_exchange(spark):
    from pyspark.sql import functions as F

    from civicstar.operators.keys import number_rows

    df = spark.range(1000).select((F.col("id") % 3).alias("hot"), F.col("id"))
    numbered = number_rows(df, [F.col("hot").asc(), F.col("id").asc()], "key")
    try:
        plan = _plan(numbered.frame)
        assert "rangepartitioning" in plan and "SinglePartition" not in plan
        assert "BroadcastHashJoin" in plan  # the per-partition offsets, one row per partition
    finally:
        numbered.release()


@pytest.mark.parametrize("job", [quality.dedupe_requests, quality.duplicate_case_report])
def test_per_case_work_combines_before_the_shuffle(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    exchange = plan.find("Exchange hashpartitioning(case_enquiry_id")
    assert exchange >= 0
    assert "partial_" in plan[exchange:], job.__name__


def test_model_plan_has_no_python(spark, sf_small):
    plan = _plan(models.predict_late_closure(spark, sf_small))
    assert "EvalPython" not in plan and "InPandas" not in plan


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small by itself, as with tables of many million rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _silver(spark, folder):
    return ST.stage_rows(spark, os.path.join(folder, "intake_rows.parquet"), new_run_dir(spark, "plan-silver"))


def test_dimension_candidates_are_hashed_not_sorted(spark, sf_small):
    silver = _silver(spark, sf_small)
    for spec in D.MEMBER_DIMENSIONS:
        assert "SortAggregate" not in _plan(D.candidates(spec, silver)), spec.name


def test_few_stored_cases_are_sent_to_the_new_rows(spark, sf_small, no_small_tables):
    silver = _silver(spark, sf_small)
    plan = _plan(unseen_cases(silver, silver, silver.limit(5)))
    assert "LeftAnti" in next(line for line in plan.splitlines() if "BroadcastHashJoin" in line)


def test_ranks_of_versions_hold_no_structs(spark, sf_small):
    rank = _silver(spark, sf_small).select(version_rank().alias("rank")).schema["rank"].dataType
    assert not [field.name for field in rank if field.dataType.typeName() == "struct"]
