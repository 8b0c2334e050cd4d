"""Reading the stored star schema: the fact joined to the members of its keys.

Reports join only the dimensions whose columns they use, and only those columns, so each
report scans and shuffles as little as it can. Member joins are left joins on the surrogate
key, so no fact row is lost; the -1 members are ordinary rows of each stored dimension.
Spark picks the join strategy from table sizes (small dimensions are broadcast, a large
location dimension is shuffled), and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import columns as C
from civicstar.operators import calendar as cal
from civicstar.sources.tables import table_path

# Stored table of each dimension and its key column.
DIMENSION_TABLES = {
    "source": ("wh_source", "source_key"),
    "request_dtl": ("wh_request_dtl", "request_dtl_key"),
    "location": ("wh_location", "location_key"),
    "location_dtl": ("wh_location_dtl", "location_dtl_key"),
}


def read_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "wh_fact_request"))


def read_dimension(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, DIMENSION_TABLES[name][0]))


def with_members(
    spark: SparkSession, sf_dir: str, fact: DataFrame, wanted: dict[str, list[str]]
) -> DataFrame:
    """Add the ``wanted`` columns of each named dimension to the fact, by surrogate key."""
    out = fact
    for name, cols in wanted.items():
        key = DIMENSION_TABLES[name][1]
        dim = read_dimension(spark, sf_dir, name).select(key, *cols)
        out = out.join(dim, key, "left")
    return out


def members_of_aggregate(
    spark: SparkSession,
    sf_dir: str,
    fact: DataFrame,
    keys: list[str],
    groups: dict[str, Column],
    measures: dict[str, Column],
    wanted: dict[str, list[str]],
) -> DataFrame:
    """Aggregate the fact by member keys first, then join the member columns.

    Catalyst does not move an aggregate below a join, so grouping fact rows by a dimension
    attribute would join (and for a large dimension, shuffle) every fact row. Grouping by the
    surrogate keys and the fact-side groups first is combined map-side and leaves at most one
    row per (key, group); the join then sees those rows, and the caller re-aggregates the
    additive ``measures`` (counts and sums with ``sum``, extremes with ``min``/``max``).
    """
    partial = fact.groupBy(*[F.col(k) for k in keys], *[e.alias(n) for n, e in groups.items()]).agg(
        *[e.alias(n) for n, e in measures.items()]
    )
    return with_members(spark, sf_dir, partial, wanted)


def open_time(fact: DataFrame | None = None) -> Column:
    """open_date plus the time of open_time_key; midnight when the time key is -1."""
    return C.combine_datetime("open_date", C.millis_from_time_key("open_time_key"))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def days_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


def month_start(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def calendar_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The generated calendar dimensions; both have a fixed size, so they are broadcast."""
    return F.broadcast(cal.dim_date(spark)), F.broadcast(cal.dim_time(spark))


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
