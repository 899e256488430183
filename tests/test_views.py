"""Reports and lookups read by name in SQL."""

from conftest import rows_of
from tramlytics.operators import lookups, reports
from tramlytics.operators.reports import STANDING_REPORTS
from tramlytics.sources.tables import load_tables
from tramlytics.sql.views import register


def test_reports_and_lookups_by_name(spark, small):
    tables = load_tables(spark, small)
    register(spark, tables)
    for name, report in STANDING_REPORTS.items():
        assert spark.table(name).columns == report(tables, None).columns
    same = lambda sql, frame: sorted(map(str, rows_of(spark.sql(sql)))) == sorted(map(str, rows_of(frame)))
    assert same("SELECT * FROM broken_vehicles", STANDING_REPORTS["broken_vehicles"](tables, None))
    assert same("SELECT * FROM line_route(1)", lookups.line_route(tables, 1))
    a, b = (r["stop_name"] for r in lookups.line_route(tables, 1).limit(2).collect())
    quoted = lambda name: "'" + name.upper().replace("'", "\\'") + " '"
    assert same(f"SELECT * FROM direct_lines_between_stops({quoted(a)}, {quoted(b)})", lookups.direct_lines_between_stops(tables, a, b))
    assert same(f"SELECT * FROM timetable_for_stop({quoted(a)})", lookups.timetable_for_stop(tables, a))
    assert same("SELECT * FROM ticket_sales_report(1, DATE '2025-01-01', DATE '2025-03-31')", lookups.ticket_sales_report(tables))


def test_bonus_and_inspection_date_of_one_id_and_of_a_column(spark, small):
    tables = load_tables(spark, small)
    register(spark, tables)
    assert tuple(spark.sql("SELECT inspector_bonus(-1), inspector_bonus(null), next_inspection_date(-1)").first()) == (0, 0, None)
    got = spark.sql("SELECT employee_id, inspector_bonus(employee_id) FROM employees")
    assert rows_of(got) == rows_of(reports.employee_salary_with_bonus(tables).select("employee_id", "bonus"))
    got = spark.sql("SELECT vehicle_id, next_inspection_date(vehicle_id) FROM vehicles")
    assert rows_of(got) == rows_of(reports.vehicle_next_inspection(tables).select("vehicle_id", "next_inspection_date"))
