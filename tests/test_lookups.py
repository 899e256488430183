"""Ordered lookups keep their order; stop names match ignoring case and trailing spaces."""

import datetime as dt

from tramlytics import jobs
from tramlytics.operators.lookups import direct_lines_between_stops, line_route, timetable_for_stop
from tramlytics.sources.tables import Tables


def test_sales_report_is_ordered_by_date_then_sale(spark, small):
    rows = jobs.ticket_sales_report(spark, small, line_id=1, start=dt.date(2022, 1, 1), end=dt.date(2025, 12, 31)).collect()
    keys = [(r.sale_date, r.sale_id) for r in rows]
    assert keys and keys == sorted(keys)


def test_sales_report_with_start_after_end_is_empty(spark, small):
    assert jobs.ticket_sales_report(spark, small, start=dt.date(2025, 2, 1), end=dt.date(2025, 1, 1)).count() == 0


def network(spark):
    # Made-up stop names: two spellings of one stop and a stop with Polish letters.
    stops = [(1, "Plac Wolności"), (2, "Dworzec "), (3, "Rynek")]
    lines = [(10, "15"), (20, "N2"), (30, "7")]
    line_stops = [(100, 10, 1, 1), (101, 10, 2, 2), (102, 10, 1, 3), (200, 20, 2, 1), (201, 20, 3, 2), (300, 30, 3, 1)]
    timetables = [(1, 100, "7:05:00", "A"), (2, 101, "06:59:00", "B"), (3, 200, "23:10:00", "A"), (4, 101, "12:00:00", "A")]
    return Tables.from_rows(
        spark, {"stops": stops, "transit_lines": lines, "line_stops": line_stops, "timetables": timetables}
    )


def test_route_lists_a_revisited_stop_twice_in_order(spark):
    rows = line_route(network(spark), 10).collect()
    assert [(r.stop_id, r.stop_order) for r in rows] == [(1, 1), (2, 2), (1, 3)]


def test_direct_lines_ignore_case_trailing_spaces_and_order(spark):
    t = network(spark)
    one = {r.line_id for r in direct_lines_between_stops(t, "plac wolności  ", "DWORZEC").collect()}
    two = {r.line_id for r in direct_lines_between_stops(t, "Dworzec", "Plac Wolności").collect()}
    assert one == two == {10}
    assert {r.line_id for r in direct_lines_between_stops(t, "Dworzec", "Dworzec").collect()} == {10, 20}
    assert direct_lines_between_stops(t, "Plac Wolnosci", "Dworzec").count() == 0


def test_timetable_is_in_clock_order_with_normalised_times(spark):
    rows = timetable_for_stop(network(spark), "dworzec").collect()
    assert [(r.departure_time, r.line_name, r.direction) for r in rows] == [
        ("06:59:00", "15", "B"),
        ("12:00:00", "15", "A"),
        ("23:10:00", "N2", "A"),
    ]
