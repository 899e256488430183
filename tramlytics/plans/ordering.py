"""Consecutive positions in a global order without a single-task window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the order, the partition contents are fixed with a
reliable checkpoint (so a retried task sees the same rows), each partition
counts its rows, and a running offset per partition is added to the
position within the partition. Only one number per partition reaches the
driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.sources.store import checkpoint_folder


def consecutive_index(df: DataFrame, order_cols, start=0, name="index", partitions=None) -> DataFrame:
    """Add ``name`` = start + zero-based position of each row in ``order_cols`` order.

    The order must be total (no ties), or positions among tied rows are
    arbitrary but still consecutive and distinct.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, count in counts:
        offsets.append((pid, running))
        running += count
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    w = Window.partitionBy("_pid").orderBy(*order_cols)
    out = ranged.join(F.broadcast(offsets_df), "_pid").withColumn(
        name, (F.lit(start) + F.col("_offset") + F.row_number().over(w) - 1).cast("bigint")
    )
    return out.drop("_pid", "_offset")


def running_sum(df: DataFrame, keys, order_col: str, value_col, name="running", partitions=None) -> DataFrame:
    """Add ``name`` = inclusive running sum of ``value_col`` per ``keys`` in ``order_col`` order.

    Lists of columns and names give several sums in one pass.

    A window partitioned by the keys alone would put every row of a hot key
    into one task. Here the rows are range-partitioned on (keys, order), so a
    hot key is split over several tasks; each task sums its own slice, and a
    small table of per-slice totals (partitions x keys rows) supplies the
    offset of every slice. ``order_col`` must be unique within a key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sums = {name: value_col} if isinstance(name, str) else dict(zip(name, value_col))
    spark = df.sparkSession
    checkpoint_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys, order_col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    upto = Window.partitionBy("_pid", *keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_local_{new}": F.sum(value).over(upto) for new, value in sums.items()})
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid", *keys)
        .agg(*(F.sum(value).alias(f"_slice_{new}") for new, value in sums.items()))
        .select("_pid", *keys, *(F.coalesce(F.sum(f"_slice_{new}").over(before), F.lit(0)).alias(f"_offset_{new}") for new in sums))
    )
    return (
        local.join(offsets, ["_pid", *keys])
        .withColumns({new: F.col(f"_offset_{new}") + F.col(f"_local_{new}") for new in sums})
        .drop("_pid", *(f"_{part}_{new}" for part in ("local", "offset") for new in sums))
    )


def running_sums_by_number(df: DataFrame, key: str, order_col: str, sums: dict, slices=32) -> DataFrame:
    """``running_sum`` for a numeric ``order_col``; ``sums`` maps new columns to the summed ones.

    Each key's rows are cut into slices at quantiles of the order, so that ``df``,
    which should be cheap to read again, is shuffled only once.
    """
    bounds = sorted(set(df.approxQuantile(order_col, [i / slices for i in range(1, slices)], 0.005)))
    at = reduce(add, [(F.col(order_col) > F.lit(int(b))).cast("int") for b in bounds], F.lit(0))
    df = df.withColumn("_slice", at)
    upto = Window.partitionBy(key, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(key, "_slice").agg(*(F.sum(value).alias(f"_total_{new}") for new, value in sums.items()))
    offsets = totals.select(key, "_slice", *(F.coalesce(F.sum(f"_total_{new}").over(before), F.lit(0)).alias(f"_offset_{new}") for new in sums))
    local = df.withColumns({new: F.sum(value).over(upto) for new, value in sums.items()})
    return (
        local.join(offsets, [key, "_slice"])
        .withColumns({new: F.col(f"_offset_{new}") + F.col(new) for new in sums})
        .drop("_slice", *(f"_offset_{new}" for new in sums))
    )
