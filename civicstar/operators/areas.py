"""Fill missing districts, neighborhoods and zip codes from other requests at the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


AREA_COLUMNS = (
    "fire_district", "pwd_district", "city_council_district", "police_district", "neighborhood",
    "neighborhood_services_district", "ward", "precinct", "location_zipcode",
)


def place() -> Column:
    """Street and rounded coordinates of a silver row; NULL if any of them is missing."""
    parts = [F.col("location_street_name"), F.round("latitude", 7), F.round("longitude", 7)]
    known = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return F.when(known, F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)]))


def usual_areas(silver: DataFrame) -> DataFrame:
    """Per place, a map from area column to its most frequent value; the smallest one on a tie.

    Values are counted before anything is gathered, so a busy place is a few rows per task.
    """
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("area"), F.col(c).alias("value")) for c in AREA_COLUMNS]))
    counts = (
        silver.select(place().alias("place"), held.alias("held"))
        .where("place is not null and held.value is not null")
        .groupBy("place", "held.area", "held.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    usual = counts.groupBy("place", "area").agg(F.min(F.struct(-F.col("rows"), "value"))["value"].alias("value"))
    return usual.groupBy("place").agg(F.map_from_entries(F.collect_list(F.struct("area", "value"))).alias("usual"))


def fill_areas(silver: DataFrame) -> DataFrame:
    """Silver with NULL areas filled by the usual ones of their place; one row per input row.

    Only rows that lack an area and have a place are joined. Values that are present never change.
    """
    lacking = place().isNotNull() & F.greatest(*[F.col(c).isNull() for c in AREA_COLUMNS])
    filled = (
        silver.where(lacking)
        .withColumn("place", place())
        .join(usual_areas(silver), "place", "left")
        .withColumns({c: F.coalesce(F.col(c), F.col("usual")[c]) for c in AREA_COLUMNS})
    )
    return silver.where(~lacking).union(filled.select(*silver.columns))
