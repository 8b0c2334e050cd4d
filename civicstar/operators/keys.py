"""Dense surrogate keys: number rows 1..n in a total order without a one-task window.

``row_number()`` over an unpartitioned window sends every row to a single task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on the partitioning. Instead:

1. range-partition the rows on the order (Spark samples the boundaries, so a hot value of the
   leading column is split across tasks as long as later columns differ);
2. sort within each partition and take each row's position inside its partition;
3. count rows per partition (one small row per partition, not per data row) and add each
   partition's running offset.

The result equals a global ``row_number()`` in that order. The partitioned rows are cached
between the count and the final write; a lost cache block is recomputed from the same
deterministic plan, so keys do not change on executor loss.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PID = "_key_partition"
_POS = "_key_position"

# Rows per partition once the numbered rows are known (and therefore rows per written file).
ROWS_PER_PARTITION = 1_000_000


_CACHED_PARTITIONING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CACHE_LOCK = threading.Lock()


def _persist_adaptively(df: DataFrame) -> DataFrame:
    """Cache ``df``, letting adaptive execution size its shuffle partitions by data volume.

    Spark keeps a cached plan's shuffle partitioning as planned unless the setting above is
    on when the plan is cached, so it is switched on for the ``persist`` call only. The lock
    keeps concurrent loads from restoring it under each other.
    """
    spark = df.sparkSession
    with _CACHE_LOCK:
        previous = spark.conf.get(_CACHED_PARTITIONING)
        spark.conf.set(_CACHED_PARTITIONING, "true")
        try:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            spark.conf.set(_CACHED_PARTITIONING, previous)


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ascending_nulls_last(columns) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


class NumberedRows:
    """Rows numbered from ``start + 1``; call ``release()`` once the result is written."""

    def __init__(self, frame: DataFrame, cached: DataFrame):
        self.frame = frame
        self._cached = cached

    def release(self) -> None:
        self._cached.unpersist()


def number_rows(
    df: DataFrame,
    order: list[Column],
    key: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> NumberedRows:
    """Add ``key`` = start + 1-based position of each row in ``order``.

    ``order`` must be total, or rows that tie must be interchangeable; otherwise which tied
    row gets which number is unspecified (as with ``row_number``).
    """
    pid = F.spark_partition_id()
    # Without an explicit count, adaptive execution may merge adjacent (small) range
    # partitions; a merged partition is still one contiguous range, sorted below, so the
    # numbering stays a global order while the task count follows the data size.
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    ranged = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PID, pid)
        .withColumn(
            _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
        )
    )
    ranged = _persist_adaptively(ranged)
    # One row per partition: bounded by the partition count, never by the data.
    counts = sorted(ranged.groupBy(_PID).count().collect())
    offsets, running = [], 0
    for pid_value, count in counts:
        offsets.append((pid_value, running))
        running += count
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, f"{_PID} int, _key_offset bigint")
    # The offset table has one row per partition, so broadcasting it is bounded.
    numbered = (
        ranged.join(F.broadcast(table), _PID, "inner")
        .withColumn(key, (F.lit(start) + F.col("_key_offset") + F.col(_POS) + 1).cast("long"))
        .drop(_PID, _POS, "_key_offset")
    )
    # Adaptive execution already sizes the partitions by volume. Where it could not (it is off,
    # or a count was forced), merge partitions without a shuffle (the keys are fixed), never
    # below the cluster's parallelism, so a small load does not write a file per partition.
    cores = spark.sparkContext.defaultParallelism
    wanted = max(-(-running // ROWS_PER_PARTITION), min(len(counts), cores), 1)
    if wanted < len(counts):
        numbered = numbered.coalesce(wanted)
    return NumberedRows(numbered, ranged)
