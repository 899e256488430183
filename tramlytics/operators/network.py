"""Route network and timetable analytics.

Route rows are line_stops rows whose line and stop exist. Pair outputs (stop
pairs sharing a line, line pairs sharing a stop) are equi-joins on the shared
key over distinct incidences, so each pair is produced once per shared line or
stop and the work is proportional to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import hms_seconds, seconds_hms


def route_rows(tables) -> DataFrame:
    return tables.line_stops.join(tables.transit_lines.select("line_id"), "line_id", "left_semi").join(
        tables.stops.select("stop_id"), "stop_id", "left_semi"
    )


def _incidences(tables) -> DataFrame:
    return route_rows(tables).select("line_id", "stop_id").distinct()


def all_direct_connections(tables) -> DataFrame:
    """Unordered stop pairs sharing at least one line, with the number of lines."""
    inc = _incidences(tables)
    a = inc.select("line_id", F.col("stop_id").alias("stop_a"))
    b = inc.select("line_id", F.col("stop_id").alias("stop_b"))
    pairs = a.join(b, "line_id").where(F.col("stop_a") < F.col("stop_b"))
    return pairs.groupBy("stop_a", "stop_b").agg(F.count(F.lit(1)).alias("line_count"))


def stop_hub_ranking(tables, top=20) -> DataFrame:
    """The ``top`` stops served by the most distinct lines."""
    per_stop = _incidences(tables).groupBy("stop_id").agg(F.count(F.lit(1)).alias("line_count"))
    best = per_stop.orderBy(F.desc("line_count"), "stop_id").limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("line_count"), "stop_id")).cast("int")
    )
    return ranked.join(tables.stops, "stop_id").select("rank", "stop_id", "stop_name", "line_count")


def line_route_stats(tables) -> DataFrame:
    """Route length, distinct stops and revisits of every line."""
    stats = tables.line_stops.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("stop_visits"),
        F.countDistinct("stop_id").alias("distinct_stops"),
        F.max("stop_order").alias("max_stop_order"),
    )
    out = tables.transit_lines.join(stats, "line_id", "left")
    visits = F.coalesce(F.col("stop_visits"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_stops"), F.lit(0)).cast("bigint")
    return out.select(
        "line_id",
        "line_name",
        visits.alias("stop_visits"),
        distinct.alias("distinct_stops"),
        (visits - distinct).alias("revisits"),
        F.col("max_stop_order").cast("int"),
    )


def line_interchanges(tables) -> DataFrame:
    """Unordered line pairs with the number of distinct stops they share."""
    inc = _incidences(tables)
    a = inc.select("stop_id", F.col("line_id").alias("line_a"))
    b = inc.select("stop_id", F.col("line_id").alias("line_b"))
    pairs = a.join(b, "stop_id").where(F.col("line_a") < F.col("line_b"))
    return pairs.groupBy("line_a", "line_b").agg(F.count(F.lit(1)).alias("shared_stops"))


def departures(tables) -> DataFrame:
    """Timetable rows with a parseable time and a direction A or B.

    Adds ``secs`` (seconds since midnight) and ``dir`` (normalised direction).
    """
    t = tables.timetables.select(
        "timetable_id",
        "line_stop_id",
        hms_seconds("departure_time").alias("secs"),
        F.upper(F.trim("direction")).alias("dir"),
    )
    return t.where(F.col("secs").isNotNull() & F.col("dir").isin("A", "B"))


def stop_hourly_departures(tables) -> DataFrame:
    """Departures per stop, hour of day and direction."""
    ls = tables.line_stops.select("line_stop_id", "stop_id").join(
        tables.stops.select("stop_id"), "stop_id", "left_semi"
    )
    d = departures(tables).join(ls, "line_stop_id")
    return d.groupBy("stop_id", (F.col("secs") / 3600).cast("int").alias("hour"), F.col("dir").alias("direction")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def line_headways(tables) -> DataFrame:
    """Gaps between consecutive distinct departure times per line stop and direction."""
    d = departures(tables).select("line_stop_id", "dir", "secs").distinct()
    w = Window.partitionBy("line_stop_id", "dir").orderBy("secs")
    gaps = d.withColumn("gap", (F.col("secs") - F.lag("secs").over(w)).cast("int"))
    return gaps.groupBy("line_stop_id", F.col("dir").alias("direction")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("avg_gap"),
    )


def service_span_by_line(tables) -> DataFrame:
    """First and last scheduled departure of each line and direction."""
    d = departures(tables).join(tables.line_stops.select("line_stop_id", "line_id"), "line_stop_id")
    span = d.groupBy("line_id", F.col("dir").alias("direction")).agg(
        F.min("secs").alias("_first"), F.max("secs").alias("_last"), F.count(F.lit(1)).alias("departures")
    )
    return span.select(
        "line_id",
        "direction",
        seconds_hms("_first").alias("first_departure"),
        seconds_hms("_last").alias("last_departure"),
        "departures",
    )


def line_coverage(tables) -> DataFrame:
    """Route rows, departures and assigned drivers per line; zeros where missing."""
    ls = tables.line_stops.select("line_stop_id", "line_id")
    route = ls.groupBy("line_id").agg(F.count(F.lit(1)).alias("route_rows"))
    deps = (
        tables.timetables.groupBy("line_stop_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(ls, "line_stop_id")
        .groupBy("line_id")
        .agg(F.sum("_n").alias("departures"))
    )
    drivers = (
        tables.employees.where(F.col("driver_license").isNotNull())
        .select("employee_id", F.explode("driver_line_ids").alias("line_id"))
        .groupBy("line_id")
        .agg(F.countDistinct("employee_id").alias("drivers"))
    )
    out = tables.transit_lines.join(route, "line_id", "left").join(deps, "line_id", "left").join(
        drivers, "line_id", "left"
    )
    return out.select(
        "line_id",
        "line_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("route_rows", "departures", "drivers")],
    )


def line_trip_counts(tables) -> DataFrame:
    """Daily trips per line and direction, counted at each direction's first stop."""
    starts = tables.line_stops.groupBy("line_id").agg(
        F.min(F.struct("stop_order", "line_stop_id")).getField("line_stop_id").alias("A"),
        F.min(F.struct((-F.col("stop_order")).alias("o"), F.col("line_stop_id"))).getField("line_stop_id").alias("B"),
    )
    start_rows = starts.select(
        "line_id",
        F.explode(F.array(
            F.struct(F.lit("A").alias("direction"), F.col("A").alias("line_stop_id")),
            F.struct(F.lit("B").alias("direction"), F.col("B").alias("line_stop_id")),
        )).alias("s"),
    ).select("line_id", "s.direction", "s.line_stop_id")
    counts = departures(tables).groupBy("line_stop_id", F.col("dir").alias("direction")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return start_rows.join(counts, ["line_stop_id", "direction"], "left").select(
        "line_id", "direction", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )


def isolated_stops(tables) -> DataFrame:
    """Stops that no existing line serves."""
    served = tables.line_stops.join(tables.transit_lines.select("line_id"), "line_id", "left_semi")
    return tables.stops.join(served.select("stop_id"), "stop_id", "left_anti").select("stop_id", "stop_name")


# Reference SQL (DuckDB) stating what isolated_stops returns.
ISOLATED_STOPS_SQL = """
SELECT stop_id, stop_name
FROM stops
WHERE stop_id NOT IN (
    SELECT stop_id FROM line_stops WHERE line_id IN (SELECT line_id FROM transit_lines)
)
"""

LINE_ROUTE_STATS_SQL = """
SELECT l.line_id, l.line_name,
       CAST(COUNT(s.line_stop_id) AS BIGINT) AS stop_visits,
       CAST(COUNT(DISTINCT s.stop_id) AS BIGINT) AS distinct_stops,
       CAST(COUNT(s.line_stop_id) - COUNT(DISTINCT s.stop_id) AS BIGINT) AS revisits,
       CAST(MAX(s.stop_order) AS INTEGER) AS max_stop_order
FROM transit_lines AS l LEFT JOIN line_stops AS s ON s.line_id = l.line_id
GROUP BY l.line_id, l.line_name
"""

_ROUTE_SQL = """
route AS (
    SELECT DISTINCT line_id, stop_id FROM line_stops
    WHERE line_id IN (SELECT line_id FROM transit_lines) AND stop_id IN (SELECT stop_id FROM stops)
)"""

ALL_DIRECT_CONNECTIONS_SQL = "WITH" + _ROUTE_SQL + """
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, CAST(COUNT(*) AS BIGINT) AS line_count
FROM route AS a JOIN route AS b ON a.line_id = b.line_id AND a.stop_id < b.stop_id
GROUP BY 1, 2
"""

LINE_INTERCHANGES_SQL = "WITH" + _ROUTE_SQL + """
SELECT a.line_id AS line_a, b.line_id AS line_b, CAST(COUNT(*) AS BIGINT) AS shared_stops
FROM route AS a JOIN route AS b ON a.stop_id = b.stop_id AND a.line_id < b.line_id
GROUP BY 1, 2
"""

STOP_HUB_RANKING_SQL = "WITH" + _ROUTE_SQL + """,
per_stop AS (SELECT stop_id, COUNT(*) AS line_count FROM route GROUP BY 1),
ranked AS (
    SELECT stop_id, line_count, ROW_NUMBER() OVER (ORDER BY line_count DESC, stop_id) AS rank FROM per_stop
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.stop_id, s.stop_name, CAST(r.line_count AS BIGINT) AS line_count
FROM ranked AS r JOIN stops AS s ON s.stop_id = r.stop_id
WHERE r.rank <= 20
"""

SERVICE_SPAN_BY_LINE_SQL = """
WITH t AS (
    SELECT ls.line_id, upper(trim(tt.direction)) AS direction, lpad(tt.departure_time, 8, '0') AS hms
    FROM timetables AS tt JOIN line_stops AS ls ON ls.line_stop_id = tt.line_stop_id
    WHERE regexp_full_match(tt.departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(split_part(tt.departure_time, ':', 1) AS INTEGER) <= 23
)
SELECT line_id, direction, MIN(hms) AS first_departure, MAX(hms) AS last_departure,
       CAST(COUNT(*) AS BIGINT) AS departures
FROM t WHERE direction IN ('A', 'B')
GROUP BY 1, 2
"""

LINE_COVERAGE_SQL = """
WITH route AS (SELECT line_id, COUNT(*) AS n FROM line_stops GROUP BY 1),
deps AS (
    SELECT ls.line_id, COUNT(*) AS n
    FROM timetables AS t JOIN line_stops AS ls ON ls.line_stop_id = t.line_stop_id GROUP BY 1
),
assigned AS (
    SELECT employee_id, unnest(driver_line_ids) AS line_id FROM employees WHERE driver_license IS NOT NULL
),
drivers AS (SELECT line_id, COUNT(DISTINCT employee_id) AS n FROM assigned GROUP BY 1)
SELECT l.line_id, l.line_name, CAST(COALESCE(r.n, 0) AS BIGINT) AS route_rows,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS departures, CAST(COALESCE(v.n, 0) AS BIGINT) AS drivers
FROM transit_lines AS l
LEFT JOIN route AS r ON r.line_id = l.line_id
LEFT JOIN deps AS d ON d.line_id = l.line_id
LEFT JOIN drivers AS v ON v.line_id = l.line_id
"""

# Valid departures: clock text H:MM:SS or HH:MM:SS (hour 0-23), direction A or B after folding.
_DEPARTURES_SQL = """
tt AS (
    SELECT timetable_id, line_stop_id, upper(trim(direction)) AS direction,
           TRY_CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600
           + TRY_CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
           + TRY_CAST(split_part(departure_time, ':', 3) AS INTEGER) AS secs
    FROM timetables
    WHERE regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(split_part(departure_time, ':', 1) AS INTEGER) <= 23
      AND upper(trim(direction)) IN ('A', 'B')
)"""

STOP_HOURLY_DEPARTURES_SQL = "WITH" + _DEPARTURES_SQL + """
SELECT ls.stop_id, CAST(tt.secs // 3600 AS INTEGER) AS hour, tt.direction, CAST(COUNT(*) AS BIGINT) AS departures
FROM tt JOIN line_stops AS ls ON ls.line_stop_id = tt.line_stop_id JOIN stops AS s ON s.stop_id = ls.stop_id
GROUP BY 1, 2, 3
"""

LINE_HEADWAYS_SQL = "WITH" + _DEPARTURES_SQL + """,
times AS (SELECT DISTINCT line_stop_id, direction, secs FROM tt),
gaps AS (
    SELECT line_stop_id, direction,
           secs - LAG(secs) OVER (PARTITION BY line_stop_id, direction ORDER BY secs) AS gap
    FROM times
)
SELECT line_stop_id, direction, CAST(COUNT(*) AS BIGINT) AS departures, CAST(MIN(gap) AS INTEGER) AS min_gap,
       CAST(MAX(gap) AS INTEGER) AS max_gap, CAST(AVG(gap) AS DOUBLE) AS avg_gap
FROM gaps GROUP BY 1, 2
"""

LINE_TRIP_COUNTS_SQL = "WITH" + _DEPARTURES_SQL + """,
ordered AS (
    SELECT line_id, line_stop_id,
           ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY stop_order, line_stop_id) AS first_rank,
           ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY stop_order DESC, line_stop_id) AS last_rank
    FROM line_stops
),
starts AS (
    SELECT line_id, line_stop_id, 'A' AS direction FROM ordered WHERE first_rank = 1
    UNION ALL SELECT line_id, line_stop_id, 'B' FROM ordered WHERE last_rank = 1
)
SELECT s.line_id, s.direction, CAST(COUNT(tt.timetable_id) AS BIGINT) AS trips
FROM starts AS s LEFT JOIN tt ON tt.line_stop_id = s.line_stop_id AND tt.direction = s.direction
GROUP BY 1, 2
"""
