"""Warehouse tables stored as Parquet folders, and the shared workspace jobs write to.

A ``Warehouse`` names one folder per table under a root. A table may also be layered on a
read-only snapshot (for example the warehouse an earlier load left behind): reads return
the snapshot plus everything appended under the root, and writes only ever touch the root.
That gives an incremental load over a snapshot without copying the snapshot first.
``NamedTables`` holds the same tables by name in the session's catalog; loads take either.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting gets
    a fresh temporary folder (and the setting is filled in); a cluster must name one.
    """
    sc = spark.sparkContext
    found = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if found:
        return found
    chosen = getattr(sc, "_civicstar_local_dir", None)
    if chosen:
        return chosen
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "jobs write their tables and lineage cuts there"
        )
    import tempfile

    chosen = tempfile.mkdtemp(prefix="civicstar-")
    sc.setCheckpointDir(chosen)
    sc._civicstar_local_dir = chosen
    return chosen


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return join_path(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_path(sf_dir: str, name: str) -> str:
    """Path of a source table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(sf_dir, f"{name}.parquet")


VERSIONS = "_versions"
# Stands for a table's snapshot in its list of parts.
SNAPSHOT = "snapshot"
PART = "part-"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


@dataclass
class Warehouse:
    """Parquet tables under ``root``; ``seeds`` maps a table to read-only snapshot paths.

    Every write goes to a folder of its own, a part, which readers don't see yet. A small file
    under ``_versions`` then names all parts of the table's new version; it appears in one step.
    So a write that stops halfway changes nothing for readers, and can simply be done again.
    Only one load may write to a table at a time. Parts that a version no longer names stay on
    storage, as readers of older versions may still use them.
    """

    root: str
    seeds: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def _versions(self, spark: SparkSession, name: str) -> list[str]:
        fs, folder = _file_system(spark, join_path(self.path(name), VERSIONS))
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(n for n in names if n.isdigit())

    def parts(self, spark: SparkSession, name: str) -> list[str]:
        """What the table's current version consists of: its own parts, and the snapshot."""
        versions = self._versions(spark, name)
        if not versions:
            return [SNAPSHOT] if self.seeds.get(name) else []
        fs, newest = _file_system(spark, join_path(self.path(name), VERSIONS, versions[-1]))
        stream = fs.open(newest)
        try:
            listed = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return listed.split()

    def exists(self, spark: SparkSession, name: str) -> bool:
        return bool(self.parts(spark, name))

    def read_parts(self, spark: SparkSession, name: str, parts: list[str], ddl: str | None = None) -> DataFrame:
        """The rows of some parts; none (under ``ddl``) without parts."""
        paths = [p for part in parts for p in (self.seeds[name] if part == SNAPSHOT else (join_path(self.path(name), part),))]
        if ddl is None:
            if not paths:
                raise FileNotFoundError(f"table {name} does not exist under {self.root}")
            return spark.read.parquet(*paths)
        if not paths:
            return spark.createDataFrame([], ddl)
        return spark.read.schema(ddl).parquet(*paths)

    def read(self, spark: SparkSession, name: str, ddl: str | None = None) -> DataFrame:
        """The whole table: its snapshot plus every append; empty (under ``ddl``) if absent."""
        return self.read_parts(spark, name, self.parts(spark, name), ddl)

    def write_part(self, df: DataFrame, name: str) -> str:
        """Write rows that no reader sees until ``switch`` names their part; returns its name."""
        part = f"{PART}{uuid.uuid4().hex}"
        df.write.parquet(join_path(self.path(name), part))
        return part

    def switch(self, spark: SparkSession, name: str, parts: list[str]) -> None:
        """Make ``parts`` the table's new version, in one step."""
        number = int((self._versions(spark, name) or ["0"])[-1]) + 1
        fs, draft = _file_system(spark, join_path(self.path(name), VERSIONS, f"draft-{uuid.uuid4().hex}"))
        stream = fs.create(draft)
        try:
            stream.write("\n".join(parts).encode())
        finally:
            stream.close()
        _, version = _file_system(spark, join_path(self.path(name), VERSIONS, f"{number:010d}"))
        if fs.exists(version) or not fs.rename(draft, version):
            raise RuntimeError(f"another load wrote to {name} at the same time; run this one again")

    def append(self, df: DataFrame, name: str) -> None:
        part = self.write_part(df, name)
        self.switch(df.sparkSession, name, [*self.parts(df.sparkSession, name), part])

    def replace(self, df: DataFrame, name: str) -> None:
        """Make ``df`` the whole table; it may be computed from the table's present rows."""
        self.switch(df.sparkSession, name, [self.write_part(df, name)])


@dataclass
class NamedTables:
    """The same tables in a database of the session's catalog, by name.

    A table that isn't there is created by its first append. ``root`` takes files that belong to
    a load but to no table, such as its staged rows.
    """

    database: str
    root: str

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.full_name(name))

    def read(self, spark: SparkSession, name: str, ddl: str | None = None) -> DataFrame:
        if ddl is not None and not self.exists(spark, name):
            return spark.createDataFrame([], ddl)
        return spark.table(self.full_name(name))

    def append(self, df: DataFrame, name: str) -> None:
        # By name, so that the order of columns doesn't matter.
        if self.exists(df.sparkSession, name):
            df = df.select(*df.sparkSession.table(self.full_name(name)).columns)
        df.write.format("parquet").mode("append").saveAsTable(self.full_name(name))
