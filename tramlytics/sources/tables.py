"""The table bundle every operator takes as its first argument.

A bundle maps each of the twelve table names to a DataFrame. Loading reads
Parquet with the declared schema and refuses files whose column names or types
differ, instead of letting the reader coerce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tramlytics.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def _same_types(actual, declared):
    # Nullability is not part of the comparison: Parquet writers differ on it.
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a == d


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table at ``path`` and check it against its declared schema."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(path)
    if not _same_types(df.schema, declared):
        raise SchemaMismatch(
            f"{name}: stored schema {df.schema.simpleString()} "
            f"differs from declared {declared.simpleString()}"
        )
    return df


@dataclass(frozen=True)
class Tables:
    """Immutable bundle of the operator's tables; writes return a new bundle."""

    spark: SparkSession
    frames: dict = field(default_factory=dict)

    def __getattr__(self, name):
        frames = object.__getattribute__(self, "frames")
        if name in frames:
            return self[name]
        raise AttributeError(name)

    def __getitem__(self, name) -> DataFrame:
        frame = self.frames[name]
        if callable(frame):
            # Tables are read on first use, so a job reads only what it touches.
            frame = frame()
            self.frames[name] = frame
        return frame

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self.frames)
        frames[name] = df
        return replace(self, frames=frames)

    @classmethod
    def from_rows(cls, spark: SparkSession, rows: dict) -> "Tables":
        """Build a bundle from Python rows (tables not given are empty)."""
        frames = {
            name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
            for name in SCHEMAS
        }
        return cls(spark, frames)


def load_tables(spark: SparkSession, folder: str, names=tuple(SCHEMAS)) -> Tables:
    """Load the tables stored as ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")

    def reader(name):
        return lambda: read_table(spark, f"{folder}/{name}.parquet", name)

    return Tables(spark, {name: reader(name) for name in names})
