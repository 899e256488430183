"""Which vehicles are out of service, kept current from two feeds.

Failure reports and workshop entries on them are read as one stream, grouped by
failure. Spark keeps the report and the latest entry of each failure as state;
both are maxima, so neither the order in which rows arrive nor repeated rows
matter. Each micro-batch appends only the failures that it changed (see
``state.EpochLog``), and the report takes the latest of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.streaming.feeds import feed_stream, job_folder, run_available
from tramlytics.streaming.state import EpochLog

REPORT = "struct<vehicle_id:bigint,report_date:date,repair_date:date>"
ENTRY = "struct<updated_at:timestamp,update_id:bigint,repaired_at:timestamp>"
FAILURE_SCHEMA = f"failure_id bigint, report {REPORT}, entry {ENTRY}"


def latest(rows: DataFrame) -> DataFrame:
    """The report and the latest entry of each failure."""
    return rows.groupBy("failure_id").agg(F.max("report").alias("report"), F.max("entry").alias("entry"))


def vehicle_availability(tables, failures: DataFrame) -> DataFrame:
    """Failures of each vehicle, how many are open since when, and whether it is available.

    A failure's latest entry tells whether it is repaired; without one its
    report does. Entries without a report, and unknown vehicles, count nowhere.
    """
    is_open = F.when(F.col("entry").isNotNull(), F.col("entry.repaired_at").isNull()).otherwise(F.col("report.repair_date").isNull())
    counts = (
        failures.where("report is not null")
        .select("report.vehicle_id", "report.report_date", is_open.alias("open"))
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("failures"), F.count_if("open").alias("open_failures"), F.min(F.when(F.col("open"), F.col("report_date"))).alias("out_since"))
    )
    return tables.vehicles.select("vehicle_id").join(counts, "vehicle_id", "left").select(
        "vehicle_id",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.coalesce("open_failures", F.lit(0)).cast("bigint").alias("open_failures"),
        "out_since",
        (F.coalesce("open_failures", F.lit(0)) == 0).alias("available"),
    )


def vehicle_availability_stream(spark, tables, feed_folder, max_files_per_trigger=None) -> DataFrame:
    """``vehicle_availability`` after consuming both feeds in ``feed_folder``."""
    reports = feed_stream(spark, feed_folder, "vehicle_failures", max_files_per_trigger).select(
        "failure_id", F.struct("vehicle_id", "report_date", "repair_date").cast(REPORT).alias("report"), F.lit(None).cast(ENTRY).alias("entry")
    )
    entries = feed_stream(spark, feed_folder, "failure_updates", max_files_per_trigger).select(
        "failure_id", F.lit(None).cast(REPORT).alias("report"), F.struct("updated_at", "update_id", "repaired_at").cast(ENTRY).alias("entry")
    )
    folder = job_folder(spark, feed_folder, "vehicle_availability_stream")
    log = EpochLog(spark, folder + "/state")
    run_available(
        latest(reports.unionByName(entries)),
        lambda changed, epoch: log.commit(epoch, logs={"failures": changed}),
        folder + "/checkpoint", "vehicle_availability_stream", mode="update",
    )
    return vehicle_availability(tables, latest(log.log("failures", FAILURE_SCHEMA)))


# Reference SQL (DuckDB) for the final report.
VEHICLE_AVAILABILITY_STREAM_SQL = """
WITH entries AS (
    SELECT * FROM failure_updates
    QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY updated_at DESC, update_id DESC) = 1
),
failures AS (
    SELECT f.vehicle_id, f.report_date,
           CASE WHEN e.update_id IS NOT NULL THEN e.repaired_at IS NULL ELSE f.repair_date IS NULL END AS is_open
    FROM (SELECT DISTINCT failure_id, vehicle_id, report_date, repair_date FROM vehicle_failures) AS f
    LEFT JOIN entries AS e USING (failure_id)
)
SELECT v.vehicle_id, COUNT(f.vehicle_id) AS failures, COUNT(*) FILTER (is_open) AS open_failures,
       MIN(f.report_date) FILTER (is_open) AS out_since, COUNT(*) FILTER (is_open) = 0 AS available
FROM vehicles AS v LEFT JOIN failures AS f USING (vehicle_id)
GROUP BY v.vehicle_id
"""
