"""Bronze sources: the raw service-request export as Parquet rows, CSV lines or CSV files.

Each reader returns the 30 export fields as text under the declared schema, plus its
provenance columns, ready for ``operators.staging.classify``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.schemas import BRONZE_FIELDS, BRONZE_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"

# The export's CSV dialect: comma separated, '"' quoting with doubled quotes inside.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

_RECORD_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before per-row cleaning, when the scan gives fewer tasks.

    A Parquet file is split by row groups, so one large row group is read by one task and
    all the trimming and parsing would run on a single core. Below the session's default
    parallelism the rows are redistributed round-robin; an input of many files or row
    groups already has enough tasks and is left alone (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def bronze_from_rows(rows: DataFrame, provenance: tuple[str, ...] = ()) -> DataFrame:
    """Bronze from a table whose first 30 columns are the export fields, in export order.

    The columns are taken by position and renamed to the export names; every value is read
    as text. ``provenance`` columns (for example the landing file) are carried along.
    """
    first = rows.columns[: len(BRONZE_FIELDS)]
    if len(first) != len(BRONZE_FIELDS):
        raise ValueError(f"bronze rows need {len(BRONZE_FIELDS)} columns, got {len(first)}")
    return rows.select(
        *[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(first, BRONZE_FIELDS)],
        *[F.col(c) for c in provenance],
    )


def read_bronze_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze Parquet export, keeping ``landing_file`` and ``landed_at`` when present."""
    rows = spark.read.parquet(path)
    provenance = tuple(c for c in ("landing_file", "landed_at") if c in rows.columns)
    return spread(bronze_from_rows(rows, provenance))


def strip_line_break(line: Column | str) -> Column:
    """Drop one trailing carriage return, which belongs to the line break."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def parse_csv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each physical CSV line into the 30 export fields with Spark's CSV parser.

    Adds the 30 fields, ``is_empty`` (the line holds nothing once its line break is gone) and
    ``field_count_ok`` (the parser found exactly 30 fields). All input columns are kept.
    """
    text = strip_line_break(line_col)
    record = F.from_csv(text, _RECORD_SCHEMA.simpleString(), CSV_OPTIONS)
    parsed = lines.withColumn("_record", record)
    return parsed.select(
        *[F.col(f"`{c}`") for c in lines.columns],
        *[F.col(f"_record.{name}").alias(name) for name in BRONZE_FIELDS],
        (text == F.lit("")).alias("is_empty"),
        F.col(f"_record.{CORRUPT_COLUMN}").isNull().alias("field_count_ok"),
    )


def read_intake_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of CSV lines (landing_file, line_no, line) and split every line."""
    lines = spark.read.parquet(path).select("landing_file", "line_no", "line")
    return parse_csv_lines(spread(lines))


def read_bronze_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV export files (a file, folder or glob) under the declared 30-field schema.

    The header line is not skipped by the reader: headers are recognised, wherever they
    occur, by ``classify``. ``landing_file`` is the file name. With ``multi_line`` a quoted
    line break stays inside its record, at the cost of reading each file in one task.
    """
    reader = spark.read.schema(_RECORD_SCHEMA).options(**CSV_OPTIONS, header="false")
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.csv(path)
    # A landing folder laid out as landing_file=<name>/ partitions names each file's rows.
    landing = F.col("landing_file") if "landing_file" in df.columns else F.col("_metadata.file_name")
    return df.select(
        *[F.col(name) for name in BRONZE_FIELDS],
        landing.alias("landing_file"),
        F.col(CORRUPT_COLUMN).isNull().alias("field_count_ok"),
    )
