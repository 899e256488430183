"""Tables, standing reports and lookups under their own names in Spark SQL.

``register(spark, tables)`` creates temporary views for the twelve tables and
the eight standing reports, and temporary functions for the lookups:

    SELECT * FROM broken_vehicles
    SELECT * FROM line_route(7) ORDER BY stop_order, line_stop_id
    SELECT * FROM direct_lines_between_stops('Main Square', 'Harbour')
    SELECT * FROM timetable_for_stop('Main Square') ORDER BY departure_time
    SELECT * FROM ticket_sales_report(7, DATE '2025-01-01', DATE '2025-03-31')
    SELECT employee_id, inspector_bonus(employee_id) FROM employees
    SELECT next_inspection_date(12)

Nothing is computed until a query reads a view. Views registered again, for
example with tables that a job has written, replace those before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.functions.columns import fold_text, hms_seconds, seconds_hms
from tramlytics.operators.reports import STANDING_REPORTS, bonus_per_inspector
from tramlytics.plans.cleaning import good_sales
from tramlytics.sources.schemas import TABLE_NAMES

LOOKUPS = {
    "line_route(line BIGINT)": """
        SELECT stop_id, stop_name, stop_order, line_stop_id FROM line_stops JOIN stops USING (stop_id) WHERE line_id = line""",
    "direct_lines_between_stops(from_stop STRING, to_stop STRING)": """
        SELECT DISTINCT a.line_id, a.line_name
        FROM line_stop_names AS a JOIN line_stop_names AS b ON a.line_id = b.line_id
        WHERE a.stop_key = lower(rtrim(from_stop)) AND b.stop_key = lower(rtrim(to_stop))""",
    "timetable_for_stop(stop STRING)": """
        SELECT timetable_id, line_name, departure_time, direction
        FROM stop_departures WHERE stop_key = lower(rtrim(stop))""",
    "ticket_sales_report(line BIGINT, first_day DATE, last_day DATE)": """
        SELECT sale_id, sale_date, ticket_type, quantity, price, CAST(quantity * price AS DECIMAL(29, 4)) AS total_revenue
        FROM valid_sales JOIN tickets USING (ticket_id)
        WHERE line_id = line AND sale_date BETWEEN first_day AND last_day""",
}
VALUES = {
    "inspector_bonus(inspector BIGINT) RETURNS DECIMAL(19, 4)":
        "coalesce((SELECT max(bonus) FROM inspector_bonuses WHERE inspector_id = inspector), 0)",
    "next_inspection_date(vehicle BIGINT) RETURNS DATE":
        "(SELECT max(next_inspection_date) FROM vehicle_next_inspection WHERE vehicle_id = vehicle)",
}


def register(spark: SparkSession, tables, as_of=None) -> None:
    """Create the views and functions over ``tables``; ``as_of`` is the reports' date."""
    views = {name: tables[name] for name in TABLE_NAMES}
    views |= {name: report(tables, as_of) for name, report in STANDING_REPORTS.items()}
    stops = tables.line_stops.join(tables.stops, "stop_id").join(tables.transit_lines, "line_id")
    views["line_stop_names"] = stops.select(
        "line_id", "line_name", "stop_id", "stop_name", "stop_order", "line_stop_id", fold_text("stop_name").alias("stop_key")
    )
    seconds = hms_seconds("departure_time")
    views["stop_departures"] = tables.timetables.join(views["line_stop_names"], "line_stop_id").where(seconds.isNotNull()).select(
        "stop_key", "timetable_id", "line_name", seconds_hms(seconds).alias("departure_time"), F.col("direction")
    )
    views["valid_sales"] = good_sales(tables)
    views["inspector_bonuses"] = bonus_per_inspector(tables, as_of)
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    for signature, body in LOOKUPS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}")
    for signature, value in VALUES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {value}")


def report_counts(spark: SparkSession, tables, as_of=None) -> DataFrame:
    """Every report and lookup that SQL can name, with the rows that it returns.

    Lookups are called for line 1, its sales in the first quarter of 2025, and the
    stops at rows 0 and 5 of the lines' routes.
    """
    register(spark, tables, as_of)
    stops = tables.line_stops.where("line_stop_id in (0, 5)").join(tables.stops, "stop_id")
    names = {r["line_stop_id"]: r["stop_name"] for r in stops.collect()}
    lookups = {
        "line_route": "line_route(1)",
        "direct_lines_between_stops": "direct_lines_between_stops(:one, :other)",
        "timetable_for_stop": "timetable_for_stop(:one)",
        "ticket_sales_report": "ticket_sales_report(1, DATE '2025-01-01', DATE '2025-03-31')",
    }
    count = "SELECT '{}' AS name, '{}' AS kind, count(*) AS row_count FROM {}"
    queries = [count.format(name, "report", name) for name in STANDING_REPORTS]
    queries += [count.format(name, "lookup", call) for name, call in lookups.items()]
    return reduce(DataFrame.unionAll, [spark.sql(q, {"one": names.get(0), "other": names.get(5)}) for q in queries])
