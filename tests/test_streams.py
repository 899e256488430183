"""Stream jobs equal their batch forms, across a stop and restart mid-feed."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from tramlytics import jobs
from tramlytics.sources.tables import read_table

PARTS = 4


def write_parts(spark, source, table, order, folder, parts):
    """Write the feed as PARTS single files in arrival order, only the given part numbers."""
    df = read_table(spark, f"{source}/{table}.parquet", table)
    numbered = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(*order)))
    for i in parts:
        staging = f"{folder}_staging_{i}"
        numbered.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(staging)
        name = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        shutil.copyfile(f"{staging}/{name}", f"{folder}/{table}.parquet.{i:04d}")


CASES = {
    "ticket_sale_stream": ("ticket_sales", ["recorded_at", "sale_id"], jobs.ticket_sale_batches, None),
    "failure_dispatch_stream": ("vehicle_failures", ["batch_id", "failure_id"], jobs.failure_dispatch, None),
    "line_revenue_stream": ("ticket_sales", ["recorded_at", "sale_id"], jobs.daily_sales_by_line, None),
    "fines_by_month_stream": ("ticket_checks", ["check_date", "check_id"], jobs.fines_summary_by_month, None),
    "open_failures_stream": (
        "vehicle_failures", ["batch_id", "failure_id"], jobs.depot_repair_backlog, ["depot_id", "open_failures", "unassigned"],
    ),
    "sales_feed_monitor_stream": ("ticket_sales", ["recorded_at", "sale_id"], jobs.batch_quality_report, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_after_restart(spark, small, tmp_path, name):
    table, order, batch_job, columns = CASES[name]
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    job = getattr(jobs, name)
    write_parts(spark, small, table, order, feed, range(PARTS // 2))
    job(spark, small, feed_folder=feed, max_files_per_trigger=1)
    write_parts(spark, small, table, order, feed, range(PARTS // 2, PARTS))
    got = job(spark, small, feed_folder=feed, max_files_per_trigger=1)
    expected = batch_job(spark, small)
    columns = columns or expected.columns
    assert rows_of(got, columns) == rows_of(expected, columns)
