"""Staging jobs: bronze export (CSV lines or Parquet rows) into silver, with a quarantine.

Each job reads its source once and writes every record once, partitioned by outcome, under a
fresh run folder of the shared workspace; silver and the quarantine are read back from that
table, so what a caller receives is what was stored. Staging is map-only: the only exchange
is the round-robin spread of an input that scans as fewer tasks than the cluster has cores.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicstar.functions import columns as C
from civicstar.operators import staging as S
from civicstar.sources import bronze as B
from civicstar.sources.tables import join_path, new_run_dir, table_path

# Audit time stamped on silver rows by the jobs below, fixed so that reruns are identical.
DEFAULT_LOAD_TIME = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)

ROW_PROVENANCE = ("landing_file", "landed_at")


class RejectedRecordError(ValueError):
    """Raised by strict staging when a record fails a check."""


def classify_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """Every line of a CSV-lines table with its fields, ``record_kind`` and ``reject_reason``."""
    parsed = B.read_intake_lines(spark, lines_path)
    return S.classify(parsed, field_count_ok=F.col("field_count_ok"), is_empty=F.col("is_empty"))


def classify_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """Every bronze Parquet row with ``record_kind`` and ``reject_reason``."""
    return S.classify(B.read_bronze_parquet(spark, rows_path))


def line_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("record_kind") == S.KIND_REJECTED).select(
        "landing_file", "line_no", "line", F.col("reject_reason").alias("reason")
    )


def row_rejects(classified: DataFrame) -> DataFrame:
    """Rejected rows: their provenance (when the bronze has it), case id as stored, reason."""
    provenance = [c for c in ROW_PROVENANCE if c in classified.columns]
    return classified.filter(F.col("record_kind") == S.KIND_REJECTED).select(
        *provenance, "case_enquiry_id", F.col("reject_reason").alias("reason")
    )


KIND = "record_kind"


class StagedTables:
    """Silver and quarantine of one staging run, stored as partitions of one written table.

    Staging writes every record once, partitioned by ``record_kind``: silver is the
    ``silver`` partition and the quarantine the ``rejected`` one. A single write needs no
    filter on the classification, which Spark would otherwise push below the projections by
    inlining it (evaluating every trim and parse again); reads prune to one partition.
    """

    def __init__(self, spark: SparkSession, path: str, provenance: tuple[str, ...], schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema  # declared, as an empty export leaves no file to read it from
        self.provenance = provenance

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _kind(self, kind: str) -> DataFrame:
        return self._stored().filter(F.col(KIND) == kind)

    def silver(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return self._kind(S.KIND_SILVER).select(*S.SILVER_COLUMNS, *keep)

    def quarantine(self) -> DataFrame:
        """Rejected records: provenance, (for rows) the case id as stored, and the reason."""
        rejected = self._kind(S.KIND_REJECTED)
        if "line" in self.provenance:
            return rejected.select(*self.provenance, F.col("reject_reason").alias("reason"))
        return rejected.select(
            *self.provenance,
            F.col("stored_case_enquiry_id").alias("case_enquiry_id"),
            F.col("reject_reason").alias("reason"),
        )

    def landings(self) -> DataFrame:
        """The distinct times at which files landed, those without any silver row included."""
        return self._stored().select("landed_at").distinct()

    def counts(self) -> DataFrame:
        return self._stored().groupBy(KIND).count()


METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while, then restore them."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """Let Spark generate one method per operator where a whole stage would exceed 8,000 bytes.

    The JVM never compiles methods longer than that; it interprets them, which takes these wide
    projections about a third longer. The setting is restored afterwards.
    """
    with session_settings(spark, {METHOD_LIMIT_CONF: "8000"}):
        yield


def write_staged(
    classified: DataFrame,
    out_dir: str,
    load_time: _dt.datetime | None,
    mode: str = "overwrite",
    folder: str = "staged",
) -> StagedTables:
    """Write every classified record once under ``out_dir/folder``, partitioned by kind.

    Silver rows carry the 35 silver columns and their landing file (and time or line number);
    rejected rows carry the reason, the case id as stored and, for CSV lines, the raw line. If the
    frame has a ``record`` column (all fields as they landed), rejected rows keep it as well.
    """
    spark = classified.sparkSession
    provenance = tuple(
        c for c in ("landing_file", "landed_at", "line_no") if c in classified.columns
    )
    kind = F.col(KIND)
    extra = [F.col("reject_reason")]
    if "line" in classified.columns:
        extra.append(F.when(kind == S.KIND_REJECTED, F.col("line")).alias("line"))
        provenance = provenance + ("line",)
    else:
        extra.append(
            F.when(kind == S.KIND_REJECTED, F.col("case_enquiry_id")).alias("stored_case_enquiry_id")
        )
    if "record" in classified.columns:
        extra.append(F.when(kind == S.KIND_REJECTED, F.col("record")).alias("record"))
    staged = classified.select(
        *S.silver_columns(load_time),
        *[F.col(c) for c in provenance if c != "line"],
        *extra,
        kind,
    )
    path = join_path(out_dir, folder)
    with compiled_in_parts(spark):
        staged.write.mode(mode).partitionBy(KIND).parquet(path)
    return StagedTables(spark, path, provenance, staged.schema)


def stage_lines_tables(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    load_time: _dt.datetime | None = DEFAULT_LOAD_TIME,
    strict: bool = False,
) -> StagedTables:
    """Stage a CSV-lines table into ``out_dir``; returns the stored silver and quarantine.

    With ``strict`` the job first looks for a rejected record and, if there is one, fails
    with an error naming it before anything is written.
    """
    classified = classify_lines(spark, lines_path)
    if strict:
        first = line_rejects(classified).orderBy("landing_file", "line_no").limit(1).collect()
        if first:
            r = first[0]
            raise RejectedRecordError(
                f"rejected record {r.landing_file} line {r.line_no}: {r.reason}"
            )
    return write_staged(classified, out_dir, load_time)


def stage_lines(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    load_time: _dt.datetime | None = DEFAULT_LOAD_TIME,
    strict: bool = False,
) -> DataFrame:
    """Stage a CSV-lines table into ``out_dir``; returns silver as stored."""
    return stage_lines_tables(spark, lines_path, out_dir, load_time, strict).silver()


CSV_PRUNING_CONF = "spark.sql.csv.parser.columnPruning.enabled"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def stage_csv_files(
    spark: SparkSession,
    path: str,
    out_dir: str,
    load_time: _dt.datetime | None = DEFAULT_LOAD_TIME,
    multi_line: bool = False,
) -> StagedTables:
    """Stage export CSV files (a file, folder or glob) read with Spark's CSV file reader.

    With column pruning on, the CSV reader parses only the fields a query uses and stops
    flagging records with too few or too many fields; it is switched off while the staging
    write runs, then restored. ``multi_line`` keeps a quoted line break inside its record
    (each file is then read by one task).

    An export may be thousands of small files in folders of their own. Spark would list each folder
    in a task of its own, and count each file as 4 MB when it deals them to tasks; here a task takes
    many folders, and many small files.
    """
    settings = {
        CSV_PRUNING_CONF: "false",
        LISTING_TASKS_CONF: str(4 * spark.sparkContext.defaultParallelism),
        OPEN_COST_CONF: "65536",
    }
    with session_settings(spark, settings):
        bronze = B.read_bronze_csv(spark, path, multi_line=multi_line)
        classified = S.classify(bronze, field_count_ok=F.col("field_count_ok"))
        return write_staged(classified.drop("field_count_ok"), out_dir, load_time)


def stage_rows_tables(
    spark: SparkSession,
    rows_path: str,
    out_dir: str,
    load_time: _dt.datetime | None = DEFAULT_LOAD_TIME,
) -> StagedTables:
    """Stage a bronze Parquet table into ``out_dir``; returns the stored silver and quarantine."""
    return write_staged(classify_rows(spark, rows_path), out_dir, load_time)


def stage_rows(
    spark: SparkSession,
    rows_path: str,
    out_dir: str,
    load_time: _dt.datetime | None = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Stage a bronze Parquet table into ``out_dir``; returns silver as stored."""
    return stage_rows_tables(spark, rows_path, out_dir, load_time).silver()


# ---------------------------------------------------------------------------------------
# Jobs over a folder of source tables, each returning its result as a DataFrame.
# ---------------------------------------------------------------------------------------


def stage_requests_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw CSV export lines into silver, writing silver and the quarantine."""
    out = new_run_dir(spark, "stage-csv")
    return stage_lines(spark, table_path(sf_dir, "intake_lines"), out)


def stage_requests_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict CSV staging: fail on the first rejected record, writing nothing."""
    out = new_run_dir(spark, "stage-strict")
    return stage_lines(spark, table_path(sf_dir, "intake_lines"), out, strict=True)


def stage_requests_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the bronze Parquet export into silver, writing silver and the quarantine."""
    out = new_run_dir(spark, "stage-parquet")
    return stage_rows(spark, table_path(sf_dir, "intake_rows"), out)


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected CSV record with its first failing check, as written to the quarantine."""
    out = new_run_dir(spark, "quarantine-csv")
    return stage_lines_tables(spark, table_path(sf_dir, "intake_lines"), out).quarantine()


def quarantine_rejects_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected bronze Parquet row with its first failing check, as quarantined."""
    out = new_run_dir(spark, "quarantine-parquet")
    return stage_rows_tables(spark, table_path(sf_dir, "intake_rows"), out).quarantine()


def reject_counts_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected CSV records per first failing check."""
    classified = classify_lines(spark, table_path(sf_dir, "intake_lines"))
    # Conditional counts in one pass: a filter on the classification would be pushed into
    # the scan by inlining it, evaluating every rule twice.
    reason = F.col("reject_reason")
    counts = classified.agg(*[F.count_if(reason == r).alias(r) for r in S.REJECT_REASONS])
    stacked = ", ".join(f"'{r}', `{r}`" for r in S.REJECT_REASONS)
    return (
        counts.selectExpr(f"stack({len(S.REJECT_REASONS)}, {stacked}) as (reason, rejects)")
        .filter(F.col("rejects") > 0)
        .select("reason", F.col("rejects").cast("long"))
    )


def landing_file_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landing file: lines, headers, empty lines, rejects and silver rows."""
    classified = classify_lines(spark, table_path(sf_dir, "intake_lines"))
    kind = F.col("record_kind")
    return classified.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == S.KIND_HEADER).alias("header_records"),
        F.count_if(kind == S.KIND_EMPTY).alias("empty_lines"),
        F.count_if(kind == S.KIND_REJECTED).alias("rejected"),
        F.count_if(kind == S.KIND_SILVER).alias("silver_rows"),
    )


def intake_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed Parquet file: rows, headers, rejects, silver rows and late silver rows."""
    classified = classify_rows(spark, table_path(sf_dir, "intake_rows"))
    kind = F.col("record_kind")
    open_date = C.date_part(F.col(S.parsed("open_dt")))
    late = (kind == S.KIND_SILVER) & (
        F.date_diff(F.col("landed_at").cast("date"), open_date) > 7
    )
    return classified.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kind == S.KIND_HEADER).alias("header_rows"),
        F.count_if(kind == S.KIND_REJECTED).alias("rejected"),
        F.count_if(kind == S.KIND_SILVER).alias("silver_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )
