"""Structured Streaming over a landing folder of bronze Parquet export files.

Files are read as they land (``readStream.parquet``); the query checkpoint records which
files each micro-batch took, so a restarted query resumes where it stopped. Each trigger
takes every file that has landed since the last one, so files of one batch are ordered by
their own ``landed_at`` and ``landing_file`` columns, and batches follow landing order.

* ``start_request_stream`` keeps silver and the star schema current: per batch it stages
  the rows (silver and quarantine overwritten under the batch id, so a replay rewrites the
  same files), appends new dimension members, then appends facts for case ids seen for the
  first time. Tables take new rows in one step, so a batch that was stopped halfway or is
  replayed writes nothing twice and leaves nothing out.
* ``start_first_seen_stream`` delivers one silver row per case id, from the earliest file
  holding it. The delivered table itself is the set of seen ids.
* ``start_hourly_count_stream`` is a stateful streaming aggregate of new requests per opening
  hour and intake channel; rows that land late count too.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstar.functions import columns as C
from civicstar.operators import staging as S
from civicstar.operators.dedupe import pick_first, sent_if_few, unseen_cases
from civicstar.plans import staging as ST
from civicstar.plans import warehouse as W
from civicstar.schemas import BRONZE_FIELDS, SILVER_COLUMNS
from civicstar.sources.bronze import bronze_from_rows, spread
from civicstar.sources.tables import Warehouse, join_path, path_exists

PROVENANCE = ("landing_file", "landed_at")

INTAKE_DDL = ", ".join(f"`{f}` STRING" for f in BRONZE_FIELDS) + (
    ", landing_file STRING, landed_at TIMESTAMP_NTZ"
)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.readStream.schema(INTAKE_DDL).parquet(landing_dir)


def classify_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch of export rows, classified for staging."""
    return S.classify(spread(bronze_from_rows(batch, PROVENANCE)))


def first_file_rows(silver: DataFrame) -> DataFrame:
    """Rows of the earliest file (by landed_at, then landing_file) giving each case a row.

    Only cases in several files have rows to drop. While those are few, they go to the rows, which
    then needn't be shuffled.
    """
    arrival = F.struct(F.col("landed_at"), F.col("landing_file"))
    files = silver.groupBy("case_enquiry_id").agg(F.min(arrival).alias("_first"), F.max(arrival).alias("_last"))
    several = sent_if_few(files.filter(F.col("_first") != F.col("_last")).drop("_last"))
    joined = silver.join(several, "case_enquiry_id", "left")
    return joined.filter(F.col("_first").isNull() | (arrival == F.col("_first"))).drop("_first")


def load_request_batch(
    spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int, load_time
) -> None:
    """Stage one micro-batch, append new members, then facts of first-seen cases."""
    out_dir = join_path(wh.root, "batches", f"batch_id={batch_id}")
    staged = ST.write_staged(classify_batch(batch), out_dir, load_time)
    dims = W.load_dimensions(spark, wh, staged.silver())
    first_rows = first_file_rows(staged.silver(keep=PROVENANCE)).select(*SILVER_COLUMNS)
    W.load_facts(spark, wh, first_rows, dims)


def start_request_stream(
    spark: SparkSession,
    landing_dir: str,
    wh: Warehouse,
    checkpoint_dir: str,
    load_time: _dt.datetime | None = ST.DEFAULT_LOAD_TIME,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``wh`` current as export files land in ``landing_dir``."""
    W.load_calendar(spark, wh)
    writer = (
        read_landing(spark, landing_dir)
        .writeStream.foreachBatch(
            lambda df, bid: load_request_batch(spark, wh, df, bid, load_time)
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def deliver_first_seen(
    spark: SparkSession, out_path: str, batch: DataFrame, batch_id: int, load_time
) -> None:
    """Append the first-seen silver row of every case id not delivered by earlier batches."""
    staged = ST.write_staged(
        classify_batch(batch), join_path(out_path + "_staging", f"batch_id={batch_id}"), load_time
    )
    silver = staged.silver(keep=PROVENANCE)
    order = ["landed_at", "landing_file", *[c for c in SILVER_COLUMNS if c != "case_enquiry_id"]]
    best = pick_first(silver, "case_enquiry_id", order).select(*SILVER_COLUMNS)
    if path_exists(spark, out_path):
        # Earlier batches only: a replay of this batch recomputes the same rows.
        seen = spark.read.parquet(out_path).filter(F.col("batch_id") < batch_id)
        best = unseen_cases(best, silver, seen)
    target = join_path(out_path, f"batch_id={batch_id}")
    best.write.mode("overwrite").parquet(target)


def start_first_seen_stream(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    load_time: _dt.datetime | None = ST.DEFAULT_LOAD_TIME,
    available_now: bool = True,
) -> StreamingQuery:
    """Deliver one silver row per case id to ``out_path`` (partitioned by batch id)."""
    writer = (
        read_landing(spark, landing_dir)
        .writeStream.foreachBatch(
            lambda df, bid: deliver_first_seen(spark, out_path, df, bid, load_time)
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_seen(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*SILVER_COLUMNS)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming count of new requests per opening hour and intake channel.

    No watermark drops rows that land late, or after a request dated in the future: the state is
    one small row per hour and channel, so all of it is kept.
    """
    classified = S.classify(bronze_from_rows(stream, PROVENANCE))
    silver = S.to_silver(classified, None).filter(F.col("open_date").isNotNull())
    hour_ms = F.floor(F.col("open_time") / 3_600_000) * 3_600_000
    rows = silver.select(C.combine_datetime("open_date", hour_ms).alias("window_start"), "source")
    return rows.groupBy("window_start", "source").agg(F.count(F.lit(1)).alias("requests"))


def start_hourly_count_stream(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write each batch's updated hourly counts under ``out_path/batch_id=<id>``."""

    def write_updates(df: DataFrame, batch_id: int) -> None:
        df.select("window_start", "source", "requests").write.mode("overwrite").parquet(
            join_path(out_path, f"batch_id={batch_id}")
        )

    writer = (
        hourly_counts(read_landing(spark, landing_dir))
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # The state store's partition count is taken from the session when the query first
    # starts and then kept in the checkpoint; size it to the cluster, not to the default.
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current count per (hour, channel): the value from the latest batch that updated it."""
    updates = spark.read.parquet(out_path)
    return updates.groupBy("window_start", "source").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )
