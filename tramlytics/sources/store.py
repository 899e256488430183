"""A versioned Parquet table store for the write jobs.

Each named table is a folder of numbered versions. A version becomes visible
only once Spark has committed it (its ``_SUCCESS`` marker exists), so readers
never see a half-written table and a failed or lost job leaves the previous
version in place. Writing never touches the version being read: an upsert
reads version n and writes version n + 1.

The store lives on the shared file system the cluster names in
``spark.checkpoint.dir`` (or ``spark.tramlytics.store`` when set), so every
executor and a restarted driver see the same tables.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.tramlytics.store"


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting it from the conf if needed.

    ``spark.checkpoint.dir`` names the folder. Where it is unset, a folder
    under the warehouse, which executors share too, is used and set.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet folder beside the checkpoints and return it read back.

    Unlike a checkpoint it is computed in one go, later steps read only the
    columns they need, and Spark knows its size when it plans joins.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/kept/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_root(spark: SparkSession) -> str:
    """The shared folder holding stored tables, from the session's settings."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        checkpoint_folder(spark)
        return root.rstrip("/")
    return checkpoint_folder(spark) + "/tramlytics-store"


def dataset_slug(source: str) -> str:
    """A stable folder name for the tables derived from one input folder."""
    source = source.rstrip("/")
    digest = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{os.path.basename(source) or 'root'}-{digest}"


class TableStore:
    """Named, versioned tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "TableStore":
        return cls(spark, f"{store_root(spark)}/{dataset_slug(source)}")

    def _versions(self, name):
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith("v") and base[1:].isdigit():
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append(int(base[1:]))
        return sorted(found)

    def _next_version(self, name):
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return 1
        numbers = [
            int(s.getPath().getName()[1:])
            for s in self._fs.listStatus(folder)
            if s.getPath().getName().startswith("v") and s.getPath().getName()[1:].isdigit()
        ]
        return max(numbers, default=0) + 1

    def exists(self, name) -> bool:
        return bool(self._versions(name))

    def location(self, name) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:08d}" if versions else None

    def read(self, name, schema=None) -> DataFrame:
        loc = self.location(name)
        if loc is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(loc)

    def read_or_empty(self, name, schema) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def write(self, name, df: DataFrame, sort_by=None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        path = f"{self.root}/{name}/v{self._next_version(name):08d}"
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(self, name, df: DataFrame, key, replaced: DataFrame | None = None) -> DataFrame:
        """Replace rows of ``name`` sharing ``key`` with ``df``'s (or with ``replaced``'s) and add ``df``."""
        keys = [key] if isinstance(key, str) else list(key)
        if not self.exists(name):
            return self.write(name, df)
        old = self.read(name, df.schema)
        kept = old.join((df if replaced is None else replaced).select(*keys).distinct(), keys, "left_anti")
        return self.write(name, kept.unionByName(df))
