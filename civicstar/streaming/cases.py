"""Streams that follow each case through its versions: overdue alerts and a live request report.

Export files are staged as they land, each batch under its own id. The silver rows stored by
earlier batches are what is known of every case. A batch reads back only the rows of cases it has
to look at: those in its files, and those that became due since the batch before. All that a batch
writes depends only on its own files and on earlier batches, and goes to a folder of its own. So a
batch that was stopped halfway, or is replayed, writes the same again in the same place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from civicstar.operators.dedupe import latest_version, sent_if_few
from civicstar.operators.history import case_versions, overdue_from, still_open, target_time
from civicstar.plans import history as H
from civicstar.plans import staging as ST
from civicstar.schemas import STATE_COLUMNS
from civicstar.sources.tables import join_path, path_exists
from civicstar.streaming.requests import classify_batch, read_landing

CASE = "case_enquiry_id"
BATCH = "batch_id"
MOMENTS_DDL = "moment TIMESTAMP_NTZ"
ALERTS_DDL = "case_enquiry_id STRING, alerted_at TIMESTAMP_NTZ, sla_target TIMESTAMP_NTZ, department STRING, queue STRING"
# Alerts depend on nothing that comes after these, so places needn't be shuffled.
ALERT_COLUMNS = STATE_COLUMNS[: STATE_COLUMNS.index("department") + 1]
CHANGES_DDL = "open_year INT, source STRING, " + ", ".join(f"{name} BIGINT" for name in H.FIGURES)


def _write(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(join_path(root, name, f"{BATCH}={batch_id}"))


def _read(spark: SparkSession, root: str, name: str, ddl: str, before: int | None = None) -> DataFrame:
    """A table written batch by batch; only the batches before one, if given."""
    path = join_path(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    rows = spark.read.schema(f"{ddl}, {BATCH} BIGINT").parquet(path)
    return (rows if before is None else rows.where(F.col(BATCH) < before)).drop(BATCH)


def _stage(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> tuple[ST.StagedTables, DataFrame]:
    """Stage a batch; returns it, and the silver rows of all earlier batches with ``landed_at``."""
    folder = join_path(root, "staged")
    staged = ST.write_staged(classify_batch(batch), folder, ST.DEFAULT_LOAD_TIME, folder=f"{BATCH}={batch_id}")
    schema = StructType([*staged.schema.fields, StructField(BATCH, LongType())])
    stored = ST.StagedTables(spark, folder, staged.provenance, schema).silver(keep=("landed_at", BATCH))
    return staged, stored.where(F.col(BATCH) < batch_id).drop(BATCH)


def _rows_of(spark: SparkSession, root: str, stored: DataFrame, cases: DataFrame, batch_id: int) -> DataFrame:
    """The stored rows of some cases.

    The case ids are written first, so that they are worked out once. While they are few, they go to
    the stored rows, which then needn't be shuffled.
    """
    _write(cases.select(CASE).distinct(), root, "cases", batch_id)
    ids = spark.read.schema(f"{CASE} STRING").parquet(join_path(root, "cases", f"{BATCH}={batch_id}"))
    return stored.join(sent_if_few(ids), CASE, "left_semi")


def alert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Write the alerts that a batch of files gives rise to, by new rows or by passing time."""
    staged, stored = _stage(spark, root, batch, batch_id)
    _write(staged.landings().withColumnRenamed("landed_at", "moment"), root, "moments", batch_id)
    before = _read(spark, root, "moments", MOMENTS_DDL, batch_id).agg(F.max("moment")).first()[0]
    moments = spark.read.schema(MOMENTS_DDL).parquet(join_path(root, "moments", f"{BATCH}={batch_id}"))
    latest = moments.agg(F.max("moment")).first()[0]
    new = staged.silver(keep=("landed_at",))
    # Cases due before the last moment of earlier batches were judged there.
    due = stored.where(still_open() & (target_time() < F.lit(latest)))
    due = due if before is None else due.where(target_time() >= F.lit(before))
    given = _read(spark, root, "alerts", ALERTS_DDL, batch_id)
    met = stored.select(CASE).join(new.select(CASE).distinct(), CASE, "left_semi")
    known = _rows_of(spark, root, stored, met.union(due.select(CASE)).join(given, CASE, "left_anti"), batch_id)
    versions = case_versions(known.unionByName(new.where(F.col(CASE).isNotNull())), ALERT_COLUMNS)
    _write(overdue_from(versions, moments).join(given, CASE, "left_anti"), root, "alerts", batch_id)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts given so far, one for each case."""
    return _read(spark, root, "alerts", ALERTS_DDL)


def _figures(cases: DataFrame, sign: int) -> DataFrame:
    return cases.select(*H.report_groups(), *[(sign * figure).alias(name) for name, figure in H.case_figures().items()])


def report_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Write what a batch of files changes in the sums behind the request report.

    A case in the batch takes back what its known state had added, and adds what its state is now.
    """
    staged, stored = _stage(spark, root, batch, batch_id)
    new, stored = (rows.select(*STATE_COLUMNS) for rows in (staged.silver(), stored))
    met = stored.select(CASE).join(new.select(CASE).distinct(), CASE, "left_semi")
    known = _rows_of(spark, root, stored, met, batch_id)
    now, before = (latest_version(rows, STATE_COLUMNS) for rows in (known.unionByName(new), known))
    changes = _figures(now, 1).unionByName(_figures(before, -1))
    sums = changes.groupBy(*H.REPORT_KEYS).agg(*[F.sum(name).alias(name) for name in H.FIGURES])
    _write(sums.where(" OR ".join(f"{name} <> 0" for name in H.FIGURES)), root, "changes", batch_id)


def read_live_report(spark: SparkSession, root: str) -> DataFrame:
    """The request report as of the last batch, summed from all changes."""
    changes = _read(spark, root, "changes", CHANGES_DDL)
    return H.as_report(changes.groupBy(*H.REPORT_KEYS).agg(*[F.sum(name).alias(name) for name in H.FIGURES]))


def _start(
    spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, available_now: bool,
    take: Callable[[SparkSession, str, DataFrame, int], None],
) -> StreamingQuery:
    writer = read_landing(spark, landing_dir).writeStream.foreachBatch(lambda batch, batch_id: take(spark, root, batch, batch_id))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_alert_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Alert once for each case still open past its target time when a file lands; see ``read_alerts``.

    ``root`` holds what is known of the cases and the alerts given. A later version of a case
    neither withdraws its alert nor repeats it.
    """
    return _start(spark, landing_dir, root, checkpoint_dir, available_now, alert_batch)


def start_report_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the request report current while files land; see ``read_live_report``."""
    return _start(spark, landing_dir, root, checkpoint_dir, available_now, report_batch)
