"""Replay quarantined rows: mend times and zip codes whose meaning is certain, then stage them again."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators import staging as S
from civicstar.plans import staging as ST
from civicstar.schemas import BRONZE_FIELDS, SILVER_DDL
from civicstar.sources.bronze import read_bronze_parquet
from civicstar.sources.tables import PART, Warehouse, join_path, new_run_dir, path_exists, table_path

# One table holds silver and the quarantine, so that a replayed row leaves one and enters the other at once.
INTAKE = "intake"
PROVENANCE_DDL = "landing_file STRING, landed_at TIMESTAMP_NTZ"
QUARANTINE_DDL = f"{PROVENANCE_DDL}, reject_reason STRING, record STRUCT<{', '.join(f'{f}: STRING' for f in BRONZE_FIELDS)}>"

LOOSE_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
COMPACT_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})[ T]([0-9]{2})([0-9]{2})([0-9]{2})$"
LONG_ZIPCODE = r"^([0-9]{5})-[0-9]{4}$"


def mend_time(field: str) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss``; text that doesn't read as one stays as it is.

    Accepts single digits, a ``T`` before the hour and ``yyyyMMdd HHmmss``. A day up to 31 that the month
    lacks means its last day, and 24:00:00 the start of the next day.
    """
    text = F.regexp_replace(C.trim_blank(field), COMPACT_TIME, "$1-$2-$3 $4:$5:$6")
    parts = F.split(text, "[-: T]")
    year, month, day, hour, minute, second = [F.lpad(F.get(parts, F.lit(i)), 4 if i == 0 else 2, "0") for i in range(6)]
    first = F.concat_ws("-", year, month, F.lit("01")).try_cast("date")
    number = day.try_cast("int")
    date = F.when(number.between(1, 31), F.least(F.date_add(first, number - 1), F.last_day(first)))
    clock = F.concat_ws(":", hour, minute, second)
    midnight = clock == "24:00:00"
    date = F.when(midnight, F.date_add(date, 1)).otherwise(date)
    mended = F.concat(date.cast("string"), F.lit(" "), F.when(midnight, "00:00:00").otherwise(clock))
    return F.coalesce(F.when(text.rlike(LOOSE_TIME), mended), F.col(field))


def mend(bronze: DataFrame) -> DataFrame:
    """A bronze frame with its times, and zip codes with four more digits, in the form that staging reads."""
    zipcode = F.regexp_replace(C.trim_blank("location_zipcode"), LONG_ZIPCODE, "$1")
    return bronze.withColumns({f: mend_time(f) for f in S.TIMESTAMP_CHECKS} | {"location_zipcode": zipcode})


def _outcome(kind: str) -> str:
    return f"/{ST.KIND}={kind}"


def _stage_part(spark: SparkSession, wh: Warehouse, bronze: DataFrame) -> list[str]:
    """Stage rows into a new part that no reader sees yet; returns its silver and its quarantine."""
    part = f"{PART}{uuid.uuid4().hex}"
    ST.write_staged(S.classify(bronze), wh.path(INTAKE), ST.DEFAULT_LOAD_TIME, folder=part)
    outcomes = [part + _outcome(kind) for kind in (S.KIND_SILVER, S.KIND_REJECTED)]
    return [o for o in outcomes if path_exists(spark, join_path(wh.path(INTAKE), o))]


def _read(spark: SparkSession, wh: Warehouse, parts: list[str], kind: str, ddl: str) -> DataFrame:
    return wh.read_parts(spark, INTAKE, [p for p in parts if p.endswith(_outcome(kind))], ddl)


def silver(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, wh, wh.parts(spark, INTAKE), S.KIND_SILVER, SILVER_DDL)


def quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows still rejected: where they came from, the reason, and all their fields as they landed."""
    return _read(spark, wh, wh.parts(spark, INTAKE), S.KIND_REJECTED, QUARANTINE_DDL)


def store_export(spark: SparkSession, wh: Warehouse, rows_path: str) -> None:
    """Stage an export into stored silver and a quarantine that keeps every field."""
    bronze = read_bronze_parquet(spark, rows_path).withColumn("record", F.struct(*BRONZE_FIELDS))
    wh.switch(spark, INTAKE, [*wh.parts(spark, INTAKE), *_stage_part(spark, wh, bronze)])


def replay(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Move quarantined rows that can be mended into stored silver; returns them as silver rows.

    The others stay in the quarantine with their first remaining fault. Both tables change in the same
    step, so a replay that stops early moves nothing, and a second one finds nothing to move.
    """
    bronze = quarantine(spark, wh).select("record.*", "landing_file", "landed_at", "record")
    replayed = _stage_part(spark, wh, mend(bronze))
    kept = [p for p in wh.parts(spark, INTAKE) if p.endswith(_outcome(S.KIND_SILVER))]
    wh.switch(spark, INTAKE, kept + replayed)
    return _read(spark, wh, replayed, S.KIND_SILVER, SILVER_DDL)


def replay_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the export, then replay what it rejected; returns the rows that silver gained."""
    wh = Warehouse(new_run_dir(spark, "replay"))
    store_export(spark, wh, table_path(sf_dir, "intake_rows"))
    return replay(spark, wh)
