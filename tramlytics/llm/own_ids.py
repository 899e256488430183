"""Ids that tell every row apart, for operators that decide by document.

A documents table may have rows without a doc_id, rows that stand in it twice,
and different texts under one doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.sources.store import checkpoint_folder

GIVEN = "_given_doc_id"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` itself if no doc_id is null or repeated; otherwise its rows numbered.

    The numbers replace doc_id, which moves to ``GIVEN``. They follow the order
    of the doc_ids, null last, and are checkpointed, so that retries agree.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs
    spark = docs.sparkSession
    checkpoint_folder(spark)
    order = [F.col(GIVEN).asc_nulls_last(), F.col("_place")]
    placed = docs.withColumnRenamed("doc_id", GIVEN).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    ranged = placed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    return ranged.withColumn("doc_id", F.monotonically_increasing_id()).drop("_place").checkpoint()


def with_given_ids(rows: DataFrame) -> DataFrame:
    """Undo ``with_own_ids``."""
    return rows.drop("doc_id").withColumnRenamed(GIVEN, "doc_id") if GIVEN in rows.columns else rows
