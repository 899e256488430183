"""Vehicle trips, joined from a timetable that only lists single departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import hms_seconds
from tramlytics.sources.store import checkpoint_folder

DAY = 86_400


def _departures(tables) -> DataFrame:
    """Distinct departures with the line's row before theirs in their direction (null at its first row)."""
    order = Window.partitionBy("line_id").orderBy("stop_order", "line_stop_id")
    has_line = F.col("line_id").isNotNull()
    rows = tables.line_stops.select(
        "line_stop_id",
        F.when(has_line, F.lag("line_stop_id").over(order)).alias("before_a"),
        F.when(has_line, F.lead("line_stop_id").over(order)).alias("before_b"),
    )
    direction = F.upper(F.trim("direction"))
    departures = (
        tables.timetables.select("timetable_id", "line_stop_id", direction.alias("direction"), hms_seconds("departure_time").alias("time"))
        .where("direction in ('A', 'B') and time is not null")
        .groupBy("line_stop_id", "direction", "time")
        .agg(F.min("timetable_id").alias("timetable_id"))
    )
    return departures.join(rows, "line_stop_id").withColumn("before", F.expr("if(direction = 'A', before_a, before_b)")).drop("before_a", "before_b")


def _continuations(departures: DataFrame) -> DataFrame:
    """Pairs of departures (earlier, timetable_id) that one vehicle makes at successive rows.

    Each pair of successive rows is read as one timeline of both rows' departures,
    with the day before in front of it. A departure continues another when that one is
    the last before it at the earlier row, and none at its own row came in between.
    """
    leaving = departures.select(F.col("line_stop_id").alias("row"), "direction", "time", F.col("timetable_id").alias("earlier"), F.lit(None).cast("bigint").alias("later"))
    reaching = departures.where("before is not null").select(F.col("before").alias("row"), "direction", "time", F.lit(None).cast("bigint").alias("earlier"), F.col("timetable_id").alias("later"))
    moments = leaving.unionByName(reaching).groupBy("row", "direction", "time").agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
    moments = moments.withColumn("at", F.explode(F.array(F.col("time") - DAY, F.col("time"))))
    past = Window.partitionBy("row", "direction").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = lambda name: F.last(F.when(F.col(name).isNotNull(), F.struct("at", name)), ignorenulls=True).over(past)
    return (
        moments.withColumn("left", last("earlier"))
        .withColumn("reached", last("later"))
        .where(f"later is not null and at >= 0 and left.at > at - {DAY} and (reached is null or reached.at <= left.at)")
        .select(F.col("later").alias("timetable_id"), F.col("left.earlier").alias("earlier"))
    )


def trips_from_timetable(tables) -> DataFrame:
    """Each distinct departure with its trip and its position along it.

    A trip carries the timetable_id of its first departure. Its departures find
    that one by pointer jumping: every round doubles how far each one looks
    back, so a line of n rows takes log2(n) joins.
    """
    checkpoint_folder(tables.spark)
    departures = _departures(tables).checkpoint()
    trips = departures.select("timetable_id").join(_continuations(departures), "timetable_id", "left").select(
        "timetable_id", F.coalesce("earlier", "timetable_id").alias("trip_id"), F.col("earlier").isNotNull().cast("int").alias("steps")
    ).checkpoint()
    longest = tables.line_stops.groupBy("line_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(max(longest - 2, 0).bit_length()):
        further = trips.select(F.col("timetable_id").alias("trip_id"), F.col("trip_id").alias("_first"), F.col("steps").alias("_more"))
        trips = trips.join(further, "trip_id").select("timetable_id", F.col("_first").alias("trip_id"), (F.col("steps") + F.col("_more")).alias("steps")).checkpoint()
    return trips.select("timetable_id", "trip_id", (F.col("steps") + 1).alias("position"))


# Reference SQL (DuckDB): follows every trip departure by departure.
TRIPS_FROM_TIMETABLE_SQL = """
WITH RECURSIVE stop_rows AS (
    SELECT line_stop_id, line_id, row_number() OVER (PARTITION BY line_id ORDER BY stop_order, line_stop_id) AS place
    FROM line_stops
),
departures AS (
    SELECT MIN(timetable_id) AS id, line_id, way, CASE way WHEN 'A' THEN place ELSE -place END AS place, secs
    FROM (
        SELECT timetable_id, line_stop_id, upper(trim(direction)) AS way,
               CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600
               + CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
               + CAST(split_part(departure_time, ':', 3) AS INTEGER) AS secs
        FROM timetables
        WHERE regexp_full_match(departure_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    ) AS t JOIN stop_rows USING (line_stop_id)
    WHERE way IN ('A', 'B')
    GROUP BY line_id, way, place, secs
),
nearest AS (
    SELECT d.id, d.line_id, d.way, d.place, d.secs, arg_min(n.id, (n.secs - d.secs + 86400) % 86400) AS next_id,
           MIN((n.secs - d.secs + 86400) % 86400) AS wait
    FROM departures AS d JOIN departures AS n
      ON n.line_id = d.line_id AND n.way = d.way AND n.place = d.place + 1 AND n.secs <> d.secs
    GROUP BY ALL
),
links AS (
    SELECT id, next_id FROM nearest AS d
    WHERE NOT EXISTS (
        SELECT 1 FROM departures AS o
        WHERE o.line_id = d.line_id AND o.way = d.way AND o.place = d.place AND o.secs <> d.secs
          AND (o.secs - d.secs + 86400) % 86400 < d.wait)
),
trips AS (
    SELECT id AS timetable_id, id AS trip_id, 1 AS position FROM departures WHERE id NOT IN (SELECT next_id FROM links)
    UNION ALL
    SELECT next_id, trip_id, position + 1 FROM trips JOIN links ON id = timetable_id
)
SELECT timetable_id, trip_id, position FROM trips
"""
