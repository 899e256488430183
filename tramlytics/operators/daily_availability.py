"""How much of each depot's fleet was fit for service on every day.

Failures become spans of days on which they were open, and spans become two
steps each: one vehicle more out of service, later one less. Days in between
are never listed for a vehicle, only for a depot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import utc_date


def open_spans(tables) -> DataFrame:
    """vehicle_id and the days (first, end; end not included, null: still open) on which a failure of it was open.

    Until the first workshop entry on a failure its report tells whether it is
    open; from then on the latest entry made by the end of each day does.
    """
    reports = tables.vehicle_failures.where("report_date is not null").groupBy("failure_id").agg(
        F.max(F.struct("vehicle_id", "report_date", "repair_date")).alias("report")
    )
    entries = tables.failure_updates.where("updated_at is not null").groupBy("failure_id", utc_date("updated_at").alias("day")).agg(
        F.max(F.struct("updated_at", "update_id", "repaired_at")).alias("entry")
    )
    states = reports.select("failure_id", "report", F.to_date(F.lit("0001-01-01")).alias("day"), F.lit(True).alias("open"), F.col("report.repair_date").alias("until"))
    states = states.unionByName(entries.select("failure_id", "day", F.col("entry.repaired_at").isNull().alias("open")), allowMissingColumns=True)
    failure = Window.partitionBy("failure_id")
    return (
        states.withColumn("report", F.max("report").over(failure))
        .withColumn("next", F.lead("day").over(failure.orderBy("day")))
        .where("open and report is not null")
        .select("report.vehicle_id", F.greatest("day", "report.report_date").alias("first"), F.least("next", "until").alias("end"))
        .where("end is null or first < end")
    )


def fleet_availability_by_day(tables, first_day=dt.date(2022, 1, 1), last_day=dt.date(2025, 12, 31)) -> DataFrame:
    """Vehicles of each depot, those out of service and the share available, day by day.

    A vehicle counts from its production date on, at the lowest of its depots.
    """
    first, after = F.lit(first_day), F.lit(last_day + dt.timedelta(days=1))
    fleet = tables.vehicles.where("production_date is not null").select(
        "vehicle_id", F.array_min("depot_ids").alias("depot_id"), F.greatest("production_date", first).alias("since")
    ).where(F.col("depot_id").isNotNull() & (F.col("since") < after))

    spans = open_spans(tables).join(fleet, "vehicle_id").select(
        "depot_id", "vehicle_id", F.greatest("first", "since").alias("first"), F.least("end", after).alias("end")
    ).where("first < end")
    step = lambda day, by: F.struct(F.col(day).alias("day"), F.lit(by).alias("by"))
    steps = spans.select("depot_id", "vehicle_id", F.inline(F.array(step("first", 1), step("end", -1))))
    steps = steps.groupBy("depot_id", "vehicle_id", "day").agg(F.sum("by").alias("by"))
    open_now = F.sum("by").over(Window.partitionBy("depot_id", "vehicle_id").orderBy("day"))
    steps = steps.withColumn("now", open_now).select("depot_id", "day", ((F.col("now") > 0).cast("int") - (F.col("now") - F.col("by") > 0).cast("int")).alias("out"))

    changes = steps.withColumn("new", F.lit(0)).unionByName(fleet.select("depot_id", F.col("since").alias("day"), F.lit(0).alias("out"), F.lit(1).alias("new")))
    changes = changes.groupBy("depot_id", "day").agg(F.sum("out").alias("out"), F.sum("new").alias("new"))
    days = tables.depots.select("depot_id", F.explode(F.sequence(first, F.lit(last_day))).alias("day"))
    so_far = Window.partitionBy("depot_id").orderBy("day")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint")
    counts = days.join(changes, ["depot_id", "day"], "left").select("depot_id", "day", total("new").alias("vehicles"), total("out").alias("out_of_service"))
    return counts.withColumn("availability", F.expr("if(vehicles > 0, (vehicles - out_of_service) / vehicles, null)"))


# Reference SQL (DuckDB): looks at every failure on every day.
FLEET_AVAILABILITY_BY_DAY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
entries AS (
    SELECT failure_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS made, repaired_at
    FROM failure_updates
    QUALIFY row_number() OVER (PARTITION BY failure_id, made ORDER BY updated_at DESC, update_id DESC) = 1
),
spans AS (
    SELECT failure_id, made, lead(made) OVER (PARTITION BY failure_id ORDER BY made) AS next_made, repaired_at FROM entries
),
failures AS (SELECT DISTINCT failure_id, vehicle_id, report_date, repair_date FROM vehicle_failures),
broken AS (
    SELECT DISTINCT f.vehicle_id, d.day
    FROM failures AS f
    JOIN days AS d ON d.day >= f.report_date
    LEFT JOIN spans AS s ON s.failure_id = f.failure_id AND s.made <= d.day AND (s.next_made IS NULL OR s.next_made > d.day)
    WHERE CASE WHEN s.made IS NOT NULL THEN s.repaired_at IS NULL ELSE f.repair_date IS NULL OR d.day < f.repair_date END
),
fleet AS (SELECT vehicle_id, production_date, list_min(depot_ids) AS depot_id FROM vehicles)
SELECT p.depot_id, d.day, COUNT(v.vehicle_id) AS vehicles, COUNT(b.vehicle_id) AS out_of_service,
       CASE WHEN COUNT(v.vehicle_id) > 0 THEN (COUNT(v.vehicle_id) - COUNT(b.vehicle_id)) / COUNT(v.vehicle_id) END AS availability
FROM depots AS p CROSS JOIN days AS d
LEFT JOIN fleet AS v ON v.depot_id = p.depot_id AND v.production_date <= d.day
LEFT JOIN broken AS b ON b.vehicle_id = v.vehicle_id AND b.day = d.day
GROUP BY p.depot_id, d.day
"""
