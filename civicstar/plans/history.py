"""Jobs on what was known when: the version history of every case, and past reports from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators.history import HISTORY_COLUMNS, case_versions
from civicstar.plans import staging as ST
from civicstar.sources.tables import join_path, new_run_dir, table_path

REPORT_KEYS = ("open_year", "source")
REPORT_COLUMNS = (*REPORT_KEYS, "request_count", "closed_count", "on_time_rate", "mean_hours_to_close")
MS_PER_HOUR = 3_600_000
# Whole numbers per case that the report's figures are computed from.
FIGURES = ("cases", "closed", "on_time", "timed", "open_ms")


def stage_landed(spark: SparkSession, bronze_path: str, out_dir: str) -> DataFrame:
    """Stage an export; returns its silver rows, each with its ``landed_at``."""
    return ST.stage_rows_tables(spark, bronze_path, join_path(out_dir, "staging")).silver(keep=("landed_at",))


def write_history(landed: DataFrame, out_dir: str) -> DataFrame:
    """Write the version history of all cases as a table; returns it as stored."""
    history = case_versions(landed).select(*HISTORY_COLUMNS)
    path = join_path(out_dir, "case_history")
    history.write.parquet(path)
    return landed.sparkSession.read.schema(history.schema).parquet(path)


def case_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every state each case was known in, and for how long."""
    out = new_run_dir(spark, "case-history")
    return write_history(stage_landed(spark, table_path(sf_dir, "intake_rows"), out), out)


def case_figures() -> dict[str, Column]:
    """What one case adds to its group of the request report; all of it can be summed exactly."""
    opened, closed = (C.combine_datetime(f"{c}_date", f"{c}_time") for c in ("open", "closed"))
    timed = F.col("open_date").isNotNull() & F.col("closed_date").isNotNull()
    figures = (
        F.lit(1).cast("long"),
        F.col("case_status").eqNullSafe("CLOSED").cast("long"),
        F.col("on_time").eqNullSafe("ONTIME").cast("long"),
        timed.cast("long"),
        F.when(timed, F.timestamp_diff("MILLISECOND", opened, closed)).otherwise(0),
    )
    return dict(zip(FIGURES, figures, strict=True))


def report_groups() -> list[Column]:
    return [F.year("open_date").alias("open_year"), F.coalesce("source", F.lit(C.NOT_AVAILABLE)).alias("source")]


def as_report(sums: DataFrame, *keys: str) -> DataFrame:
    """The report from summed figures; groups that hold no case have no row."""
    return sums.where("cases > 0").select(
        *keys,
        *REPORT_KEYS,
        F.col("cases").alias("request_count"),
        F.col("closed").alias("closed_count"),
        (F.col("on_time") / F.col("cases")).alias("on_time_rate"),
        F.try_divide(F.col("open_ms") / MS_PER_HOUR, F.col("timed")).alias("mean_hours_to_close"),
    )


def month_end(moment: Column | str) -> Column:
    """The first day of a month whose midnight is the first one at or after a moment."""
    moment = C.col_(moment)
    month = F.trunc(moment.cast("date"), "month")
    return F.when(month.cast("timestamp_ntz") == moment, month).otherwise(F.add_months(month, 1))


def _changes(history: DataFrame, since: str, sign: int) -> DataFrame:
    figures = [(sign * figure).alias(name) for name, figure in case_figures().items()]
    return history.where(F.col(since).isNotNull()).select(month_end(since).alias("as_of"), *report_groups(), *figures)


def reports_as_known(history: DataFrame, landings: DataFrame) -> DataFrame:
    """The request report for every past month end, from only what was known at that moment.

    ``landings`` holds ``landed_at`` of all rows; the month ends after them are reported. A version
    adds its figures at the first month end of its validity and takes them back at the first one
    after it. Running sums over these changes give all reports, without repeating a case for
    every month it was known in. They run over groups and months, not over cases.
    """
    keys = ("as_of", *REPORT_KEYS)
    changes = _changes(history, "valid_from", 1).unionByName(_changes(history, "valid_to", -1))
    changes = changes.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in FIGURES])
    moments = landings.select(month_end("landed_at").alias("as_of")).distinct()
    last = moments.agg(F.max("as_of")).first()[0]
    # A group is reported at all moments from its first on, also where nothing changed.
    groups = changes.groupBy(*REPORT_KEYS).agg(F.min("as_of").alias("first"))
    months = F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    still = groups.select(months, *REPORT_KEYS, *[F.lit(0).cast("long").alias(n) for n in FIGURES]).join(moments, "as_of", "left_semi")
    dense = changes.unionByName(still).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in FIGURES])
    so_far = Window.partitionBy(*REPORT_KEYS).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    sums = dense.select(*keys, *[F.sum(n).over(so_far).alias(n) for n in FIGURES])
    return as_report(sums.withColumn("as_of", F.col("as_of").cast("timestamp_ntz")), "as_of")


def request_report_as_known_then(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The request report of every past month end, as it looked then."""
    out = new_run_dir(spark, "past-reports")
    landed = stage_landed(spark, table_path(sf_dir, "intake_rows"), out)
    return reports_as_known(write_history(landed, out), landed)
