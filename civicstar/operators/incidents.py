"""Group reports of the same incident: same type, near in place and time, directly or by a chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.operators.components import component_roots
from civicstar.sources.tables import new_run_dir

# How far two linked reports may lie apart: 0.001 degrees each way, in units of the seventh decimal, and 72 hours.
REACH = 10_000
HOURS_APART = 72
PERIOD = HOURS_APART * 3_600_000_000

SPOT = ("type", "y", "x", "period")
# Half of the cells around a cell; the others see it as their neighbour.
NEXT_CELLS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell(units: str) -> Column:
    return F.floor(F.col(units) / REACH)


def _spots(reports: DataFrame) -> DataFrame:
    """One row for all reports of a type at one exact place within one period of 72 hours."""
    return reports.groupBy(*SPOT).agg(
        F.min("request_id").alias("request_id"),
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
        F.count(F.lit(1)).alias("reports"),
    )


def _runs(spots: DataFrame) -> DataFrame:
    """Per cell and period, the smallest request of the unbroken run of reports it belongs to.

    Any two reports within a cell are near in place, so only time can part them. The windows run
    over at most one row for each period, however many reports a cell has.
    """
    cell = ["type", "cell_y", "cell_x"]
    periods = spots.groupBy(*cell, "period").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("request_id").alias("least"))
    in_time = Window.partitionBy(*cell).orderBy("period")
    parted = F.coalesce(F.col("first") - F.lag("last").over(in_time) > PERIOD, F.lit(False))
    numbered = periods.withColumn("parted", parted.cast("int")).withColumn("run", F.sum("parted").over(in_time))
    return numbered.select(*cell, "period", F.min("least").over(Window.partitionBy(*cell, "run")).alias("run_id"))


def _links(spots: DataFrame) -> DataFrame:
    """Runs of neighbouring cells that hold two linked reports.

    Reports at one place and period count as one row with their first and last moment, which decide
    whether a neighbour is near in time. So the compared rows grow with places, not with reports.
    """
    steps = F.array(*[F.struct(F.lit(y).alias("dy"), F.lit(x).alias("dx"), F.lit(p).alias("dp")) for y, x in NEXT_CELLS for p in (-1, 0, 1)])
    here = spots.withColumn("step", F.explode(steps)).select(
        "type", (F.col("cell_y") + F.col("step.dy")).alias("cell_y"), (F.col("cell_x") + F.col("step.dx")).alias("cell_x"),
        (F.col("period") + F.col("step.dp")).alias("period"), *[F.col(c).alias(f"{c}_here") for c in ("y", "x", "first", "last", "run_id")],
    )
    near = (
        (F.abs(F.col("y") - F.col("y_here")) <= REACH)
        & (F.abs(F.col("x") - F.col("x_here")) <= REACH)
        & (F.greatest(F.col("first") - F.col("last_here"), F.col("first_here") - F.col("last")) <= PERIOD)
    )
    return here.join(spots, ["type", "cell_y", "cell_x", "period"]).where(near).select("run_id", "run_id_here").distinct()


def group_incidents(reports: DataFrame) -> DataFrame:
    """``request_id, incident_id, reports`` for each of the given reports.

    ``reports`` has a unique ``request_id``, ``type``, ``latitude`` and ``longitude`` with seven decimals, and
    ``moment`` in microseconds; none of them NULL. An incident is named by its smallest request.
    """
    placed = reports.select(
        "request_id", "type", "moment", F.floor(F.col("moment") / PERIOD).alias("period"),
        *[(F.col(c).cast("decimal(10,7)") * 10_000_000).cast("long").alias(n) for c, n in (("latitude", "y"), ("longitude", "x"))],
    )
    spots = _spots(placed).withColumns({"cell_y": _cell("y"), "cell_x": _cell("x")})
    path = new_run_dir(reports.sparkSession, "incident-spots")
    spots.join(_runs(spots), ["type", "cell_y", "cell_x", "period"]).write.parquet(path)
    spots = reports.sparkSession.read.parquet(path)
    roots = component_roots(_links(spots)).withColumnRenamed("id", "run_id")
    named = spots.join(roots, "run_id", "left").withColumn("incident_id", F.coalesce("root", "run_id"))
    sizes = named.groupBy("incident_id").agg(F.sum("reports").alias("reports"))
    return placed.join(named.select(*SPOT, "incident_id"), list(SPOT)).join(sizes, "incident_id").select("request_id", "incident_id", "reports")
