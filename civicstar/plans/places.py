"""Jobs on where requests lie: one location for each place, and reports of the same incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators.incidents import group_incidents
from civicstar.plans import star
from civicstar.plans import warehouse as W
from civicstar.plans.merge import replace_facts
from civicstar.sources.tables import Warehouse, new_run_dir, table_path

# What a location member may lack.
DETAILS = ("neighborhood", "zipcode", "latitude", "longitude")
STREETS = ("street_name1", "street_name2")


def fitting_locations(members: DataFrame) -> DataFrame:
    """For each partial location member: ``location_key``, ``fitting_members`` and, if that is 1, ``complete_key``.

    A partial member lacks a detail. A complete member fits it if both streets and all details that the
    partial one has are equal. Complete members are counted once for every set of details that may be
    lacking, so a street with many members is never paired with itself. Members without a street are left out.
    """
    known = members.where((F.col("location_key") != -1) & (F.col("street_name1") != C.UNKNOWN)).select(
        "location_key", *STREETS, F.nullif("neighborhood", F.lit(C.NOT_AVAILABLE)).alias("neighborhood"), *DETAILS[1:]
    )
    lacks = sum(F.col(c).isNull().cast("int") * 2**i for i, c in enumerate(DETAILS))
    known = known.withColumn("lacks", lacks)
    masks = [
        F.struct(F.lit(mask).alias("lacks"), *[F.when(F.lit(not mask >> i & 1), F.col(c)).alias(c) for i, c in enumerate(DETAILS)])
        for mask in range(1, 2 ** len(DETAILS))
    ]
    shared = ["lacks", *STREETS, *DETAILS]
    complete = (
        known.where("lacks = 0").select("location_key", *STREETS, F.explode(F.array(*masks)).alias("seen"))
        .select("location_key", *STREETS, "seen.*")
        .groupBy(*shared).agg(F.count(F.lit(1)).alias("fitting"), F.min("location_key").alias("complete_key"))
        .select("fitting", "complete_key", *[F.col(c).alias(f"_{c}") for c in shared])
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in shared]
    # Spark knows only the size of the stored members, not that each is counted once for every set of details:
    # without the hint it would gather all of that on the driver to broadcast it.
    return known.where("lacks > 0").join(complete.hint("merge"), same, "left").select(
        "location_key", F.coalesce("fitting", F.lit(0)).cast("long").alias("fitting_members"), F.when(F.col("fitting") == 1, F.col("complete_key")).alias("complete_key")
    )


def repoint_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Point facts of partial locations to the one complete location that fits, if there is just one.

    Returns ``request_id, old_location_key, fitting_members, location_key`` for every fact whose location
    was partial. Only parts of the table that hold a changed fact are written again; a second run
    changes nothing.
    """
    fact = W.read_table(spark, wh, W.FACT)
    path = new_run_dir(spark, "partial-locations")
    fact.join(fitting_locations(W.read_table(spark, wh, "dim_location")), "location_key").select(
        "request_id", F.col("location_key").alias("old_location_key"), "fitting_members", F.coalesce("complete_key", "location_key").alias("location_key")
    ).write.parquet(path)
    partial = spark.read.schema("request_id long, old_location_key long, fitting_members long, location_key long").parquet(path)
    moved = partial.where("location_key <> old_location_key").select("request_id", "location_key")
    replace_facts(spark, wh, wh.write_part(fact.drop("location_key").join(moved, "request_id").select(*fact.columns), W.FACT))
    return partial


def repoint_partial_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the export, then let facts of partial locations count at their complete one."""
    wh = W.stored_warehouse(spark, sf_dir, "repoint")
    W.run_load(spark, wh, table_path(sf_dir, "intake_rows"))
    return repoint_facts(spark, wh)


def group_requests_into_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The incident that each stored request with a type and coordinates reports."""
    members = {"request_dtl": ["type"], "location": ["latitude", "longitude"]}
    rows = star.with_members(spark, sf_dir, star.read_fact(spark, sf_dir), members)
    placed = rows.where((F.col("type") != C.NOT_AVAILABLE) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return group_incidents(placed.select("request_id", "type", "latitude", "longitude", star.micros_since_epoch(star.open_time()).alias("moment")))
