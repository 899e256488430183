"""Loading under rules: made-up rows whose faults are known, then the stored tables checked again."""

import datetime as dt
from decimal import Decimal
from tramlytics.operators.constrained import judged_rows
from tramlytics.sources.tables import Tables

DAY = dt.date(2024, 1, 1)


def rules(df):
    key = df.columns[0]
    return {r[key]: r["rules"] for r in df.collect()}


def test_lowest_faultless_row_keeps_a_shared_value(spark):
    rows = Tables.from_rows(spark, {"transit_lines": [(1, "a line name too long"), (2, "N1"), (3, "n1 "), (3, "n1 "), (4, None), (5, None)]})
    got = rules(judged_rows("transit_lines", rows.transit_lines, rows))
    assert got == {1: ["length:line_name"], 2: [], 3: ["unique:line_name"], 4: ["not_null:line_name"], 5: ["not_null:line_name"]}
    # A faulty row below the holder breaks only its own rule; one above it breaks both.
    people = [(i, "A", "B", pesel, DAY, DAY, salary, None, None, None, None, None) for i, pesel, salary in ((1, "7", None), (2, "7", Decimal(5)), (3, "7", None))]
    rows = Tables.from_rows(spark, {"employees": people})
    assert rules(judged_rows("employees", rows.employees, rows)) == {1: ["not_null:salary"], 2: [], 3: ["not_null:salary", "unique:pesel"]}


def test_references_name_stored_rows_and_lists_lose_missing_entries(spark):
    stored = Tables.from_rows(spark, {"vehicle_types": [(1, "bus", "A", 40)], "depots": [(7, "d", "x", "A"), (9, "e", "x", "A")]})
    rows = Tables.from_rows(spark, {"vehicles": [(1, 1, DAY, DAY, [9, 8, 7]), (2, 5, DAY, DAY, None), (3, None, DAY, DAY, [8])]})
    got = judged_rows("vehicles", rows.vehicles, stored)
    assert rules(got) == {1: [], 2: ["fk:type_id"], 3: ["not_null:type_id"]}
    assert {r.vehicle_id: r.depot_ids for r in got.collect()} == {1: [9, 7], 2: None, 3: []}
