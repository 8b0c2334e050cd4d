"""Warehouse loads: calendar, the four member dimensions and the request fact.

The order is fixed: stage silver, load the calendar, load each member dimension (appending
only new members, then reading the table again), then append the new facts. Every step is
idempotent: a rerun on the same input adds nothing, and a load stopped after its dimensions
can simply be started over.

Stored keys never change. New member keys continue densely above the largest stored key in
natural-key order, and new request ids above the largest stored id in request order, using
the range-partitioned numbering of ``operators.keys`` (no single-task window).
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions import columns as C
from civicstar.operators import calendar as cal
from civicstar.operators import dimensions as D
from civicstar.operators import facts as FX
from civicstar.operators import staging as S
from civicstar.operators.dedupe import latest_version, unseen_cases
from civicstar.plans import staging as ST
from civicstar.sources.bronze import bronze_from_rows
from civicstar.sources.tables import SNAPSHOT, NamedTables, Warehouse, join_path, new_run_dir, path_exists, table_path

FACT = "fact_request"
DIM_DATE = "dim_date"
DIM_TIME = "dim_time"
ALL_TABLES = (DIM_DATE, DIM_TIME) + tuple(s.name for s in D.MEMBER_DIMENSIONS) + (FACT,)

# Stored warehouse tables in a folder of source tables, by the name this library uses.
STORED_TABLES = {
    "dim_source": "wh_source",
    "dim_request_dtl": "wh_request_dtl",
    "dim_location": "wh_location",
    "dim_location_dtl": "wh_location_dtl",
    FACT: "wh_fact_request",
}

TABLE_DDL = {
    DIM_DATE: schemas.DIM_DATE_DDL,
    DIM_TIME: schemas.DIM_TIME_DDL,
    FACT: schemas.FACT_REQUEST_DDL,
    **{s.name: s.ddl for s in D.MEMBER_DIMENSIONS},
}

STAGES = ("silver", "calendar", "dimensions", "facts")


def stored_warehouse(spark: SparkSession, sf_dir: str, name: str = "warehouse") -> Warehouse:
    """A fresh writable warehouse layered on the stored tables of ``sf_dir``."""
    seeds = {t: (table_path(sf_dir, src),) for t, src in STORED_TABLES.items()}
    return Warehouse(new_run_dir(spark, name), seeds)


def empty_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(new_run_dir(spark, name))


def new_database(spark: SparkSession, database: str, folder: str) -> NamedTables:
    """Warehouse tables by name, in a database whose files lie under ``folder``.

    The database is created if the catalog doesn't have it; tables are, when first loaded.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{join_path(folder, 'tables')}'")
    return NamedTables(database, folder)


def read_table(spark: SparkSession, wh: Warehouse | NamedTables, name: str) -> DataFrame:
    return wh.read(spark, name, TABLE_DDL[name])


def load_calendar(spark: SparkSession, wh: Warehouse | NamedTables) -> dict[str, DataFrame]:
    """Append the calendar days and seconds not stored yet; returns both tables."""
    out = {}
    for name, gen, key in ((DIM_DATE, cal.dim_date, "date_key"), (DIM_TIME, cal.dim_time, "time_key")):
        # A fixed, small size (9,497 days; 86,400 seconds): one file each.
        wanted = gen(spark).coalesce(1)
        if wh.exists(spark, name):
            stored = read_table(spark, wh, name).select(key)
            wanted = wanted.join(stored, key, "left_anti")
        wh.append(wanted, name)
        out[name] = read_table(spark, wh, name)
    return out


def complete_stored_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the days and seconds that the stored calendar lacks; returns both tables in one.

    A stored table that isn't there counts as empty.
    """
    paths = {DIM_DATE: table_path(sf_dir, "wh_date"), DIM_TIME: table_path(sf_dir, "wh_time")}
    seeds = {name: (path,) for name, path in paths.items() if path_exists(spark, path)}
    tables = load_calendar(spark, Warehouse(new_run_dir(spark, "calendar"), seeds))
    days = tables[DIM_DATE].withColumnRenamed("date_key", "calendar_key").withColumn("table_name", F.lit(DIM_DATE))
    seconds = tables[DIM_TIME].withColumnRenamed("time_key", "calendar_key").withColumn("table_name", F.lit(DIM_TIME))
    return days.unionByName(seconds, allowMissingColumns=True).select(
        "table_name", "calendar_key", "date", "year", "month", "day", "time", "hour", "minute", "second"
    )


def load_dimension(
    spark: SparkSession, wh: Warehouse | NamedTables, spec: D.DimensionSpec, silver: DataFrame, **params
) -> DataFrame:
    """Append the new members of ``silver`` to one dimension; returns the table afterwards.

    A missing table is created holding only its unknown (-1) member, which counts as stored,
    so a row whose attributes equal the unknown member resolves to -1 and adds nothing.
    """
    if not wh.exists(spark, spec.name):
        wh.append(spec.unknown_member(spark), spec.name)
    stored = read_table(spark, wh, spec.name)
    new = D.new_members(spec, D.candidates(spec, silver, **params), stored)
    numbered = D.assign_keys(spec, new, D.largest_key(stored, spec.key))
    try:
        wh.append(numbered.frame.select(*spec.columns), spec.name)
    finally:
        numbered.release()
    return read_table(spark, wh, spec.name)


def load_dimensions(
    spark: SparkSession, wh: Warehouse | NamedTables, silver: DataFrame, location_params: dict | None = None
) -> dict[str, DataFrame]:
    """Load the four member dimensions; they are independent, so their Spark jobs are
    submitted concurrently from driver threads and share the cluster."""
    def one(spec: D.DimensionSpec) -> DataFrame:
        params = (location_params or {}) if spec.name == "dim_location" else {}
        return load_dimension(spark, wh, spec, silver, **params)

    with ThreadPoolExecutor(max_workers=len(D.MEMBER_DIMENSIONS)) as pool:
        loaded = list(pool.map(one, D.MEMBER_DIMENSIONS))
    return {spec.name: table for spec, table in zip(D.MEMBER_DIMENSIONS, loaded)}


def largest_request_id(spark: SparkSession, wh: Warehouse | NamedTables) -> int:
    if not wh.exists(spark, FACT):
        return 0
    top = read_table(spark, wh, FACT).agg(F.max("request_id")).first()[0]
    return max(int(top or 0), 0)


def load_facts(
    spark: SparkSession,
    wh: Warehouse | NamedTables,
    silver: DataFrame,
    dimensions: dict[str, DataFrame],
    location_params: dict | None = None,
) -> DataFrame:
    """Append a fact row per silver row whose case id is not stored; returns the new rows.

    Repeats of a new case within the load all stay. Request ids continue above the largest
    stored id in request order.
    """
    start = largest_request_id(spark, wh)
    new = silver
    if wh.exists(spark, FACT):
        new = unseen_cases(silver, silver, read_table(spark, wh, FACT))
    numbered = FX.number_facts(new.select(*schemas.STATE_COLUMNS), start)
    try:
        rows = FX.resolve_facts(numbered.frame, dimensions, location_params, keep=("request_id",))
        with ST.compiled_in_parts(spark):
            wh.append(FX.fact_projection(rows), FACT)
    finally:
        numbered.release()
    return read_table(spark, wh, FACT).filter(F.col("request_id") > F.lit(start))


@dataclass
class LoadResult:
    silver: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    new_facts: DataFrame | None = None


def run_load(
    spark: SparkSession,
    wh: Warehouse | NamedTables,
    bronze_rows_path: str | None = None,
    silver: DataFrame | None = None,
    load_time: _dt.datetime | None = ST.DEFAULT_LOAD_TIME,
    stop_after: str | None = None,
    location_params: dict | None = None,
) -> LoadResult:
    """Run one load into ``wh``: stage, calendar, dimensions, facts, in that order.

    Give either a bronze Parquet path (staged into ``wh`` as ``silver`` and ``quarantine``)
    or an already staged silver frame. ``stop_after`` ends the run after the named stage.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}")
    result = LoadResult()
    if silver is None:
        silver = ST.stage_rows(spark, bronze_rows_path, join_path(wh.root, "staging"), load_time)
    result.silver = silver
    if stop_after == "silver":
        return result
    if stop_after == "calendar":
        result.tables.update(load_calendar(spark, wh))
        return result
    # The calendar and the member dimensions are independent tables: load them concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        calendar = pool.submit(load_calendar, spark, wh)
        members = pool.submit(load_dimensions, spark, wh, silver, location_params)
        result.tables.update(calendar.result())
        dims = members.result()
    result.tables.update(dims)
    if stop_after == "dimensions":
        return result
    result.new_facts = load_facts(spark, wh, silver, dims, location_params)
    result.tables[FACT] = read_table(spark, wh, FACT)
    return result


def load_archived_silver(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame:
    """Load silver files whose dates are days since 1970-01-01; returns the appended facts.

    Day numbers become dates without any time zone; a NULL stays NULL.
    """
    silver = spark.read.parquet(path)
    dates = {date: C.date_from_epoch_day(date) for _, date, _ in S.TIMESTAMP_FIELDS}
    return run_load(spark, wh, silver=silver.withColumns(dates)).new_facts


def load_lines(spark: SparkSession, wh: Warehouse | NamedTables, lines_path: str) -> DataFrame:
    """Stage a CSV export given as lines and load it; returns the fact table as stored."""
    silver = ST.stage_lines(spark, lines_path, new_run_dir(spark, "lines-staging"))
    run_load(spark, wh, silver=silver)
    return read_table(spark, wh, FACT)


def load_bronze_subset(
    spark: SparkSession, wh: Warehouse, rows: DataFrame, tag: str, load_time=ST.DEFAULT_LOAD_TIME
) -> LoadResult:
    """Stage an in-memory bronze frame (30 export fields first) and load it into ``wh``."""
    classified = S.classify(bronze_from_rows(rows, ("landing_file", "landed_at")))
    staged = ST.write_staged(classified, join_path(wh.root, f"staging-{tag}"), load_time)
    return run_load(spark, wh, silver=staged.silver(), load_time=load_time)


# ---------------------------------------------------------------------------------------
# Jobs over a folder of source tables, each returning its result as a DataFrame.
# ---------------------------------------------------------------------------------------


def requests_by_month_and_source(
    spark: SparkSession, bronze: DataFrame, load_time=ST.DEFAULT_LOAD_TIME
) -> DataFrame:
    """Requests per open year, month and intake channel, from any bronze frame.

    Stages the rows, loads ``dim_date`` and ``dim_source`` into an empty warehouse, resolves
    open_date_key and source_key as the fact load does, and counts facts per calendar year and
    month (NULL for key -1) and source member text ('Not Available' for -1).
    """
    wh = empty_warehouse(spark, "monthly-by-source")
    classified = S.classify(bronze_from_rows(bronze))
    silver = ST.write_staged(classified, join_path(wh.root, "staging"), load_time).silver()
    calendar = load_calendar(spark, wh)
    dim_source = load_dimension(spark, wh, D.DIM_SOURCE, silver)
    values = FX.fact_values()
    rows = D.standardized(silver).select(
        values["open_date_key"].alias("open_date_key"),
        *FX.natural_key_columns(D.DIM_SOURCE),
    )
    rows = D.lookup_key(rows, D.DIM_SOURCE, dim_source, FX.NK_PREFIX)
    dates = F.broadcast(calendar[DIM_DATE].select(
        F.col("date_key").alias("open_date_key"), "year", "month"
    ))
    sources = dim_source.select("source_key", "source")
    return (
        rows.join(dates, "open_date_key", "left")
        .join(sources, "source_key", "left")
        .groupBy("year", "month", "source")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _member_job(spark: SparkSession, sf_dir: str, spec: D.DimensionSpec) -> DataFrame:
    wh = stored_warehouse(spark, sf_dir, spec.name)
    silver = ST.stage_rows(spark, table_path(sf_dir, "intake_rows"), join_path(wh.root, "staging"))
    return load_dimension(spark, wh, spec, silver)


def load_dim_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add new intake channels from silver to the stored source dimension."""
    return _member_job(spark, sf_dir, D.DIM_SOURCE)


def load_dim_request_dtl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add new request classifications from silver to the stored request-detail dimension."""
    return _member_job(spark, sf_dir, D.DIM_REQUEST_DTL)


def load_dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add new street locations from silver to the stored location dimension."""
    return _member_job(spark, sf_dir, D.DIM_LOCATION)


def load_dim_location_dtl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add new district combinations from silver to the stored district dimension."""
    return _member_job(spark, sf_dir, D.DIM_LOCATION_DTL)


def load_fact_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new requests to the stored fact table; returns the appended rows."""
    wh = stored_warehouse(spark, sf_dir, "load-fact")
    return run_load(spark, wh, table_path(sf_dir, "intake_rows")).new_facts


def build_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the whole star schema from the bronze export into an empty warehouse."""
    wh = empty_warehouse(spark, "build")
    return run_load(spark, wh, table_path(sf_dir, "intake_rows")).tables[FACT]


def incremental_warehouse_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole load on top of the stored warehouse; returns the fact table afterwards."""
    wh = stored_warehouse(spark, sf_dir, "incremental")
    return run_load(spark, wh, table_path(sf_dir, "intake_rows")).tables[FACT]


def _table_counts(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    return {t: (read_table(spark, wh, t).count() if wh.exists(spark, t) else 0) for t in ALL_TABLES}


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True if both hold the same rows, each as often; the rows are shuffled once."""
    counted = a.withColumn("_surplus", F.lit(1)).unionByName(b.withColumn("_surplus", F.lit(-1)))
    return counted.groupBy(*a.columns).agg(F.sum("_surplus").alias("_surplus")).filter("_surplus <> 0").isEmpty()


def same_table(spark: SparkSession, a: Warehouse, b: Warehouse, name: str) -> bool:
    """True if a table has the same rows in both warehouses. A snapshot that both share isn't read."""
    parts = [wh.parts(spark, name) for wh in (a, b)]
    if all(SNAPSHOT in p for p in parts) and a.seeds[name] == b.seeds[name]:
        parts = [[part for part in p if part != SNAPSHOT] for p in parts]
    return _same_rows(*[wh.read_parts(spark, name, p, TABLE_DDL[name]) for wh, p in zip((a, b), parts)])


def rerun_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental load twice, and separately stop one after its dimensions and start
    it over. Returns the rows each table gained from the second full run (all zero); fails
    if the restarted sequence leaves any table different from the uninterrupted one."""
    bronze = table_path(sf_dir, "intake_rows")
    once = stored_warehouse(spark, sf_dir, "rerun")
    run_load(spark, once, bronze)
    before = _table_counts(spark, once)
    run_load(spark, once, bronze)
    after = _table_counts(spark, once)

    restarted = stored_warehouse(spark, sf_dir, "restart")
    run_load(spark, restarted, bronze, stop_after="dimensions")
    run_load(spark, restarted, bronze)
    for t in ALL_TABLES:
        if not same_table(spark, once, restarted, t):
            raise AssertionError(f"restarted load left {t} different from an uninterrupted load")
    rows = [(t, after[t] - before[t]) for t in ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def backfill_in_two_loads(spark: SparkSession, sf_dir: str, split: str = "2020-01-01") -> DataFrame:
    """Two incremental loads, files landed before ``split`` first; returns the fact table."""
    wh = stored_warehouse(spark, sf_dir, "backfill")
    rows = spark.read.parquet(table_path(sf_dir, "intake_rows"))
    early = F.col("landed_at") < F.lit(split).cast("timestamp_ntz")
    load_bronze_subset(spark, wh, rows.filter(early), "early")
    result = load_bronze_subset(spark, wh, rows.filter(~early), "late")
    return result.tables[FACT]


def dimension_load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What one incremental load added to each dimension and the fact: counts and key ranges."""
    wh = stored_warehouse(spark, sf_dir, "summary")
    result = run_load(spark, wh, table_path(sf_dir, "intake_rows"))
    parts = []
    for spec_name, key in [(s.name, s.key) for s in D.MEMBER_DIMENSIONS] + [(FACT, "request_id")]:
        before = spark.read.parquet(*wh.seeds[spec_name]).select(key)
        # Appended rows are exactly the table's parts other than its snapshot.
        own = [part for part in wh.parts(spark, spec_name) if part != SNAPSHOT]
        added = wh.read_parts(spark, spec_name, own, TABLE_DDL[spec_name]).select(key)
        parts.append(
            added.agg(
                F.count(F.lit(1)).alias("rows_added"),
                F.min(key).alias("first_new_key"),
                F.max(key).alias("last_new_key"),
            ).select(
                F.lit(spec_name).alias("table_name"),
                F.lit(before.count()).cast("long").alias("rows_before"),
                F.col("rows_added").cast("long"),
                F.col("first_new_key").cast("long"),
                F.col("last_new_key").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_fact_from_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the fact table from deduplicated silver, replacing it as a whole."""
    wh = stored_warehouse(spark, sf_dir, "refresh")
    silver = ST.stage_rows(spark, table_path(sf_dir, "intake_rows"), join_path(wh.root, "staging"))
    dims = load_dimensions(spark, wh, silver)
    # Facts are numbered once they are complete, as they are much narrower than silver.
    numbered = FX.number_rows_by_case(FX.resolve_facts(latest_version(silver, schemas.STATE_COLUMNS), dims))
    target = Warehouse(join_path(wh.root, "refreshed"))
    try:
        target.replace(FX.fact_projection(numbered.frame), FACT)
    finally:
        numbered.release()
    return read_table(spark, target, FACT)
