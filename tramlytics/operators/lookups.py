"""Parameterised passenger and sales lookups.

Stop names are matched on their folded form (lower case, no trailing spaces),
so the filter runs on the small stops table and the matched stops drive the
joins into the route and timetable tables. Parameters enter plans as literals,
never through SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import fold_text, hms_seconds, seconds_hms
from tramlytics.plans.cleaning import GOOD_SALES_SQL, good_sales


def line_route(tables, line_id=1) -> DataFrame:
    """The stops of one line in route order; a revisited stop repeats."""
    route = tables.line_stops.where(F.col("line_id") == F.lit(line_id).cast("bigint"))
    return (
        route.join(tables.stops, "stop_id")
        .select("stop_id", "stop_name", "stop_order", "line_stop_id")
        .orderBy("stop_order", "line_stop_id")
    )


def _name_key(tables, name, default_line_stop):
    """One-column frame of the folded stop name to look for."""
    if name is not None:
        return tables.spark.range(1).select(fold_text(F.lit(name)).alias("_key"))
    return (
        tables.line_stops.where(F.col("line_stop_id") == default_line_stop)
        .join(tables.stops, "stop_id")
        .select(fold_text("stop_name").alias("_key"))
    )


def matching_stops(tables, name, default_line_stop=0) -> DataFrame:
    """Stops whose folded name equals the folded ``name``."""
    keys = _name_key(tables, name, default_line_stop).distinct()
    return tables.stops.join(F.broadcast(keys), fold_text("stop_name") == F.col("_key")).select(
        "stop_id", "stop_name"
    )


def direct_lines_between_stops(tables, name1=None, name2=None) -> DataFrame:
    """Lines with a route row at a stop matching each name (unordered, symmetric)."""
    def lines_at(name, default):
        stops = matching_stops(tables, name, default).select("stop_id")
        return tables.line_stops.join(stops, "stop_id", "left_semi").select("line_id")

    return (
        tables.transit_lines.join(lines_at(name1, 0), "line_id", "left_semi")
        .join(lines_at(name2, 5), "line_id", "left_semi")
        .select("line_id", "line_name")
    )


def timetable_for_stop(tables, name=None) -> DataFrame:
    """All departures from a named stop in both directions, by clock time."""
    stops = matching_stops(tables, name, 0).select("stop_id")
    line_stops = tables.line_stops.join(stops, "stop_id", "left_semi").select("line_stop_id", "line_id")
    deps = (
        tables.timetables.join(line_stops, "line_stop_id")
        .join(tables.transit_lines, "line_id")
        .withColumn("_secs", hms_seconds("departure_time"))
        .where(F.col("_secs").isNotNull())
    )
    return deps.orderBy("_secs", "timetable_id").select(
        "timetable_id", "line_name", seconds_hms("_secs").alias("departure_time"), "direction"
    )


def _micros(moment: dt.datetime) -> int:
    return int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000


def ticket_sales_report(tables, line_id=1, start=dt.date(2025, 1, 1), end=dt.date(2025, 3, 31)) -> DataFrame:
    """Every valid sale on one line between two inclusive dates, not aggregated.

    The line and date tests are applied to the raw feed first (a missing
    sale_date becomes a receipt-time range in UTC), so they reach the Parquet
    scan; removing replays cannot move them there by itself. A null line or
    bound gives no rows.
    """
    if line_id is None or start is None or end is None:
        return ticket_sales_report(tables, -1, dt.date(1970, 1, 2), dt.date(1970, 1, 1)).limit(0)
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=(end - start).days + 1)
    received = (F.col("recorded_at") >= F.timestamp_micros(F.lit(_micros(lo)))) & (
        F.col("recorded_at") < F.timestamp_micros(F.lit(_micros(hi)))
    )
    raw = tables.ticket_sales.where(
        (F.col("line_id") == F.lit(line_id).cast("bigint"))
        & (F.col("sale_date").between(F.lit(start), F.lit(end)) | (F.col("sale_date").isNull() & received))
    )
    sales = good_sales(tables.with_table("ticket_sales", raw)).where(
        (F.col("line_id") == F.lit(line_id).cast("bigint"))
        & F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return (
        sales.join(tables.tickets.select("ticket_id", "ticket_type", "price"), "ticket_id")
        .orderBy("sale_date", "sale_id")
        .select(
            "sale_id",
            "sale_date",
            "ticket_type",
            "quantity",
            "price",
            (F.col("quantity") * F.col("price")).cast("decimal(29,4)").alias("total_revenue"),
        )
    )


# Reference SQL (DuckDB) for ticket_sales_report with its default parameters.
TICKET_SALES_REPORT_SQL = "WITH" + GOOD_SALES_SQL + """
SELECT s.sale_id, s.sale_date, t.ticket_type, s.quantity, t.price,
       CAST(s.quantity * t.price AS DECIMAL(29, 4)) AS total_revenue
FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id
WHERE s.line_id = 1 AND s.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

LINE_ROUTE_SQL = """
SELECT s.stop_id, st.stop_name, s.stop_order, s.line_stop_id
FROM line_stops AS s JOIN stops AS st ON st.stop_id = s.stop_id
WHERE s.line_id = 1
"""

# Default stop names: the stops of route rows 0 (and 5), matched on lower(rtrim(name)).
_DEFAULT_NAME_SQL = """(
    SELECT lower(rtrim(st.stop_name)) FROM line_stops AS ls JOIN stops AS st ON st.stop_id = ls.stop_id
    WHERE ls.line_stop_id = {row}
)"""

DIRECT_LINES_BETWEEN_STOPS_SQL = """
WITH at1 AS (
    SELECT ls.line_id FROM line_stops AS ls JOIN stops AS st ON st.stop_id = ls.stop_id
    WHERE lower(rtrim(st.stop_name)) = """ + _DEFAULT_NAME_SQL.format(row=0) + """
),
at2 AS (
    SELECT ls.line_id FROM line_stops AS ls JOIN stops AS st ON st.stop_id = ls.stop_id
    WHERE lower(rtrim(st.stop_name)) = """ + _DEFAULT_NAME_SQL.format(row=5) + """
)
SELECT line_id, line_name FROM transit_lines
WHERE line_id IN (SELECT line_id FROM at1) AND line_id IN (SELECT line_id FROM at2)
"""

TIMETABLE_FOR_STOP_SQL = """
SELECT t.timetable_id, l.line_name, lpad(t.departure_time, 8, '0') AS departure_time, t.direction
FROM timetables AS t
JOIN line_stops AS ls ON ls.line_stop_id = t.line_stop_id
JOIN transit_lines AS l ON l.line_id = ls.line_id
JOIN stops AS st ON st.stop_id = ls.stop_id
WHERE lower(rtrim(st.stop_name)) = """ + _DEFAULT_NAME_SQL.format(row=0) + """
  AND regexp_full_match(t.departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
  AND TRY_CAST(split_part(t.departure_time, ':', 1) AS INTEGER) <= 23
"""
