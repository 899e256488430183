"""Tables kept by month, where a load rewrites only the months that gain rows.

A load writes new versions of those months into a folder of its own and then one
marker that names them, for all tables at once. If it fails before that, readers
still see the state before it. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.functions.columns import month_start
from tramlytics.sources.store import checkpoint_folder, keep
from tramlytics.streaming.state import EpochLog

VERSIONS = "load bigint, table_name string, month date, path string"


@dataclass(frozen=True)
class Kind:
    """A table's schema, its key, and the date column that tells a row's month."""

    schema: object
    key: str
    date: str


class MonthlyTables:
    def __init__(self, spark: SparkSession, folder: str, kinds: dict[str, Kind]):
        checkpoint_folder(spark)
        self.spark, self.folder, self.kinds = spark, folder.rstrip("/"), kinds
        self.log = EpochLog(spark, f"{self.folder}/loads")

    def read(self, name: str, months=None) -> DataFrame:
        """The table, or only some ``months`` (their first days) of it."""
        versions = self.log.log("versions", VERSIONS).where(F.col("table_name") == name)
        newest = versions.groupBy("month").agg(F.max_by("path", "load").alias("path")).collect()  # one row a month
        paths = [r["path"] for r in newest if months is None or r["month"] in months]
        schema = self.kinds[name].schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def load(self, rows: dict[str, DataFrame]) -> dict[str, dict]:
        """Add the rows whose keys their months do not hold yet; returns how many each table's months gained."""
        gains, versions = {}, []
        last = self.log.last_epoch()
        number = 0 if last is None else last + 1
        place = f"{self.folder}/data/{number:08d}_{uuid.uuid4().hex[:12]}"
        for name, df in rows.items():
            kind = self.kinds[name]
            month = month_start(kind.date).alias("_month")
            df = keep(df.select(*kind.schema.names, month))
            reached = {r["_month"] for r in df.select("_month").distinct().collect()}
            new = df if last is None else keep(df.join(self.read(name, reached).select(kind.key), kind.key, "left_anti"))
            gains[name] = {r["_month"]: r["count"] for r in new.groupBy("_month").count().collect()}
            if gains[name]:
                whole = self.read(name, gains[name]).select("*", month).unionByName(new)
                whole.hint("rebalance", "_month").write.partitionBy("_month").parquet(f"{place}/{name}")
                versions += [(number, name, m, f"{place}/{name}/_month={m}") for m in gains[name]]
        if versions:
            self.log.commit(number, logs={"versions": self.spark.createDataFrame(versions, VERSIONS).coalesce(1)})
        return gains
