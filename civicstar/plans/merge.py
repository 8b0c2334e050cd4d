"""Bring stored facts up to date: cases closed since, and new cases, in one new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators import facts as FX
from civicstar.operators.dedupe import latest_version, sent_if_few, unseen_cases
from civicstar.plans import staging as ST
from civicstar.plans import warehouse as W
from civicstar.schemas import STATE_COLUMNS
from civicstar.sources.tables import PART, SNAPSHOT, Warehouse, join_path, new_run_dir, table_path


def closed_since(latest: DataFrame, fact: DataFrame) -> DataFrame:
    """Versions that closed later than the stored fact of their case, with its ``request_id``.

    Only ids and times are compared with the stored facts; whole versions are read for those that differ.
    """
    closed = latest.where("closed_date IS NOT NULL").select("case_enquiry_id", C.combine_datetime("closed_date", "closed_time").alias("_closed"))
    stored = fact.select("case_enquiry_id", "request_id", "close_date")
    later = closed.join(stored, "case_enquiry_id").where("close_date IS NULL OR _closed > close_date")
    found = latest.join(sent_if_few(later.select("case_enquiry_id", "request_id")), "case_enquiry_id")
    return found.select("request_id", *STATE_COLUMNS)


def replace_facts(spark: SparkSession, wh: Warehouse, changes: str) -> None:
    """Let the facts in the written part ``changes`` take the place of stored ones with their ids.

    Only parts of the table that hold such facts are written again, and the table switches in one step.
    """
    fact = W.read_table(spark, wh, W.FACT)
    changed = wh.read_parts(spark, W.FACT, [changes], W.TABLE_DDL[W.FACT]).select("request_id")
    if changed.isEmpty():
        return
    parts = wh.parts(spark, W.FACT)
    outdated = set()
    if parts:
        part_of = F.regexp_extract("_metadata.file_path", f"/({PART}[0-9a-f]+)/[^/]*$", 1)
        located = fact.select("request_id", part_of.alias("part")).join(changed, "request_id", "left_semi")
        # At most one row for each part of the table.
        outdated = {row.part or SNAPSHOT for row in located.select("part").distinct().collect()}
    kept = [part for part in parts if part not in outdated]
    if outdated:
        unchanged = wh.read_parts(spark, W.FACT, sorted(outdated), W.TABLE_DDL[W.FACT]).join(changed, "request_id", "left_anti")
        kept.append(wh.write_part(unchanged, W.FACT))
    wh.switch(spark, W.FACT, [*kept, changes])


def merge_facts(spark: SparkSession, wh: Warehouse, silver: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Merge the latest version of every case in ``silver`` into the stored facts.

    A stored fact whose case has closed since takes the new version's values and keeps its
    ``request_id`` and case id. A case not stored adds one row; such rows are numbered above the
    largest stored id. Only parts of the table that hold a changed fact are written again. Readers
    see the old table until all is written; merging the same input again changes nothing.
    """
    path = join_path(new_run_dir(spark, "latest-versions"), "silver")
    latest_version(silver, STATE_COLUMNS).write.parquet(path)
    latest = spark.read.schema(silver.select(*STATE_COLUMNS).schema).parquet(path)
    fact = W.read_table(spark, wh, W.FACT)
    closed = FX.resolve_facts(closed_since(latest, fact), dimensions, keep=("request_id",))
    # New facts are numbered once they are complete, as they are much narrower than silver.
    new = FX.resolve_facts(unseen_cases(latest, latest, fact), dimensions)
    numbered = FX.number_rows_by_case(new, W.largest_request_id(spark, wh))
    try:
        changes = wh.write_part(FX.fact_projection(closed).unionByName(FX.fact_projection(numbered.frame)), W.FACT)
    finally:
        numbered.release()
    replace_facts(spark, wh, changes)
    return W.read_table(spark, wh, W.FACT)


def merge_export(spark: SparkSession, wh: Warehouse, bronze_path: str) -> DataFrame:
    """Stage an export, add new dimension members, then merge its cases; returns all facts."""
    silver = ST.stage_rows(spark, bronze_path, new_run_dir(spark, "merge-staging"))
    return merge_facts(spark, wh, silver, W.load_dimensions(spark, wh, silver))


def merge_case_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the stored facts up to date from the export: closed cases and new ones."""
    return merge_export(spark, W.stored_warehouse(spark, sf_dir, "merge"), table_path(sf_dir, "intake_rows"))
