"""Year-partitioned layouts of the fact and silver tables, so that reports prune by year.

Rows are range-partitioned on (year, sort columns) before the write: every task writes a
contiguous slice of one or a few years, already sorted, so each year folder holds few,
sorted files (good Parquet min/max statistics) and no task receives a whole hot year.
A filter on ``open_year`` then reads only the matching folders.

The fact can also be laid out for filters on a month and on a neighborhood alike, along a curve
that runs through both, see ``write_clustered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.plans import star
from civicstar.plans.quality import staged_silver
from civicstar.sources.tables import join_path, new_run_dir

YEAR = "open_year"


def write_partitioned(
    df: DataFrame,
    path: str,
    sort_columns: list[str],
    year_of: str = "open_date",
    num_partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` partitioned by ``open_year`` (year of ``year_of``; NULL in the
    null partition), sorted within partitions by ``sort_columns``; returns the stored table.

    Without ``num_partitions``, adaptive execution sizes the partitions by volume."""
    ranges = [num_partitions] if num_partitions else []
    with_year = df.withColumn(YEAR, F.year(year_of).cast("int"))
    order = [F.col(YEAR).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in sort_columns]
    (
        with_year.repartitionByRange(*ranges, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy(YEAR)
        .parquet(path)
    )
    # The schema is declared, as an empty table leaves no file to read it from.
    return df.sparkSession.read.schema(with_year.schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_partitioned_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored fact partitioned by open year; returns per-partition rows and dates."""
    path = join_path(new_run_dir(spark, "fact-by-year"), "fact_request")
    return (
        write_partitioned(star.read_fact(spark, sf_dir), path, ["open_date", "request_id"])
        .groupBy(F.col(YEAR).cast("int").alias(YEAR))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("open_date").alias("min_open_date"),
            F.max("open_date").alias("max_open_date"),
        )
    )


def write_partitioned_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write staged silver partitioned by open year; returns per-partition rows and cases."""
    path = join_path(new_run_dir(spark, "silver-by-year"), "silver")
    silver = staged_silver(spark, sf_dir, "silver-by-year-staging")
    return (
        write_partitioned(silver, path, ["open_date", "case_enquiry_id"])
        .groupBy(F.col(YEAR).cast("int").alias(YEAR))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("case_enquiry_id").alias("distinct_cases"),
        )
    )


# Slices of time that the clustered layout has, and files for each of them.
TIME_SLICES = 8
FILES_PER_SLICE = 16


def write_clustered(rows: DataFrame, path: str, day: str = "open_date", place: str = "neighborhood") -> DataFrame:
    """Write ``rows`` so that filters on a stretch of days or on a place read few of the files.

    Time is cut into slices with about equally many rows. The files follow a curve that runs through
    the places of one slice forwards, of the next one backwards, and so on. So each file covers one
    slice of time and a few places, also where two slices meet. A place with very many rows spreads
    over several files by day. Returns the stored table.
    """
    number = F.unix_date(day)
    cuts = rows.select(number.alias("d")).approxQuantile("d", [i / TIME_SLICES for i in range(1, TIME_SLICES)], 0.001)
    time_slice = sum(((number > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    # One row for each place; their numbers follow the order of their names.
    places = rows.select(F.col(place).alias("_name")).distinct().withColumn("_place", F.row_number().over(Window.orderBy("_name")))
    placed = rows.join(places, F.col(place).eqNullSafe(F.col("_name"))).withColumn("_slice", time_slice)
    curve = [F.col("_slice"), F.when(F.col("_slice") % 2 == 0, F.col("_place")).otherwise(-F.col("_place")), F.col(day), F.xxhash64(*rows.columns)]
    placed.repartitionByRange(TIME_SLICES * FILES_PER_SLICE, *curve).sortWithinPartitions(*curve).select(*rows.columns).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def files_by_filter(table: DataFrame) -> DataFrame:
    """For each month and neighborhood of a stored table: its rows, and the files that may hold them.

    Whether a file may hold a value follows from the smallest and largest value in it, as readers
    judge it from the statistics that Parquet files carry.
    """
    month = F.trunc("open_date", "month")
    names = table.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("matching_rows"))
    names = names.withColumn("place", F.row_number().over(Window.orderBy("neighborhood")))
    months = table.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("matching_rows"))
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(month).alias("first_month"), F.max(month).alias("last_month"), F.min("neighborhood").alias("first"), F.max("neighborhood").alias("last")
    )
    total = F.lit(files.count()).alias("files")
    covered = files.select(F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    by_month = months.join(covered.groupBy("month").agg(F.count(F.lit(1)).alias("files_read")), "month")
    ends = files.select("first", "last")
    for end in ("first", "last"):
        ends = ends.join(names.select(F.col("neighborhood").alias(end), F.col("place").alias(f"{end}_place")), end)
    covered = ends.select(F.explode(F.sequence("first_place", "last_place")).alias("place"))
    by_name = names.join(covered.groupBy("place").agg(F.count(F.lit(1)).alias("files_read")), "place")
    columns = ("matching_rows", total, "files_read")
    return by_month.select(F.lit("open_month").alias("filter_column"), F.date_format("month", "yyyy-MM").alias("filter_value"), *columns).unionByName(
        by_name.select(F.lit("neighborhood").alias("filter_column"), F.col("neighborhood").alias("filter_value"), *columns)
    )


def fact_with_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored facts, each with the neighborhood of its location."""
    fact = star.read_fact(spark, sf_dir)
    placed = star.with_members(spark, sf_dir, fact, {"location": ["neighborhood"]})
    return placed.select(*fact.columns, F.coalesce("neighborhood", F.lit(C.NOT_AVAILABLE)).alias("neighborhood"))


def cluster_fact_by_month_and_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored fact clustered by month and neighborhood; returns the files each filter reads."""
    path = join_path(new_run_dir(spark, "fact-clustered"), "fact_request")
    return files_by_filter(write_clustered(fact_with_neighborhood(spark, sf_dir), path))
