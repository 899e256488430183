"""Hiring, staff removal, store keys and feed cleaning."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tramlytics import jobs
from tramlytics.operators import deletes
from tramlytics.operators.keys import assign_ids
from tramlytics.operators.onboarding import onboard_employees
from tramlytics.sources.schemas import SCHEMAS
from tramlytics.sources.store import TableStore
from tramlytics.sources.tables import Tables, load_tables

D = dt.date(1990, 1, 1)
PAY = Decimal("5000.0000")
REQUEST_SCHEMA = (
    "seq bigint, first_name string, last_name string, pesel string, date_of_birth date, "
    "date_of_employment date, salary decimal(19,4), role string, details string"
)


def test_hiring_statuses_follow_request_order(spark):
    # Made-up people and national ids.
    existing = spark.createDataFrame(
        [(0, "Ala", "Nowak", "90010100000", D, D, PAY, None, None, None, None, "EN")], SCHEMAS["employees"]
    )
    requests = spark.createDataFrame(
        [
            (1, "Jan", "Kos", "90010111111", D, D, PAY, "Kierowca", "BD"),
            (2, "Ewa", "Lis", "90010111111", D, D, PAY, "Kontroler", "EN"),
            (3, "Ola", "Wilk", "90010100000", D, D, PAY, "Kontroler", "DE"),
            (4, "Piotr", "Sowa", "90010122222", D, D, PAY, "Sprzątacz", "x"),
            (5, "Anna", "Zając", "90010133333", D, D, PAY, None, None),
            (6, "Adam", "Kruk", "90010144444", D, D, PAY, "Mechanik", "AB"),
            (7, "Iga", "Mak", "90010155555", D, D, PAY, "Kontroler", "EN"),
            (8, "Ula", "Bór", "90010144444", D, D, PAY, "Mechanik", "E"),
            (9, "Kuba", "Dąb", "9001016666 6", D, D, PAY, "Kierowca", "B"),
        ],
        REQUEST_SCHEMA,
    )
    employees, outcome = onboard_employees(requests, existing, next_id=1)
    got = {r.seq: (r.status, r.new_id) for r in outcome.collect()}
    assert got == {
        1: ("accepted", 1),
        2: ("duplicate_pesel", None),
        3: ("duplicate_pesel", None),
        4: ("invalid_role", None),
        5: ("invalid_role", None),
        6: ("invalid_row", None),
        7: ("accepted", 2),
        8: ("accepted", 3),
        9: ("invalid_row", None),
    }
    new = employees.where(F.col("employee_id") >= 1).collect()
    roles = {
        r.employee_id: [c for c in ("driver_license", "mechanic_specialization", "inspector_languages") if r[c] is not None]
        for r in new
    }
    assert roles == {1: ["driver_license"], 2: ["inspector_languages"], 3: ["mechanic_specialization"]}
    assert employees.count() == 4


def staff(spark):
    employees = [
        (1, "A", "B", "1", D, D, PAY, "B", [1, 1], None, None, "EN"),   # driver and inspector
        (2, "C", "D", "2", D, D, PAY, None, None, "E", [5], None),      # mechanic
        (3, "E", "F", "3", D, D, PAY, None, None, None, None, None),    # no role
    ]
    checks = [(10, 1, 1, D, 2), (10, 1, 1, D, 2), (11, None, 1, D, 0)]
    failures = [(20, 1, 7, 2, D, None, None), (21, 1, 7, None, D, D, None)]
    return Tables.from_rows(spark, {"employees": employees, "ticket_checks": checks, "vehicle_failures": failures})


def test_removing_a_driver_takes_every_role_and_blanks_history(spark):
    t = staff(spark)
    ids = spark.createDataFrame([(1,), (2,), (99,)], "employee_id bigint")
    new, outcome = deletes.remove_drivers(t, ids)
    assert [tuple(r) for r in outcome.collect()] == [(1, 2, 2, 0)]
    assert sorted(r.employee_id for r in new.employees.collect()) == [2, 3]
    assert [r.inspector_id for r in new.ticket_checks.collect()] == [None, None, None]
    assert new.ticket_checks.count() == 3


def test_removing_a_mechanic_keeps_failures_unassigned(spark):
    t = staff(spark)
    new, outcome = deletes.remove_mechanics(t, spark.createDataFrame([(2,)], "employee_id bigint"))
    assert [tuple(r) for r in outcome.collect()] == [(2, 1, 0, 1)]
    assert sorted((r.failure_id, r.mechanic_id) for r in new.vehicle_failures.collect()) == [(20, None), (21, None)]


def test_store_keys_are_consecutive_in_batch_then_sale_order(spark, small):
    tables = load_tables(spark, small)
    keyed, next_free = assign_ids(tables, next_id=1000)
    rows = keyed.join(tables.ticket_sales.select("sale_id", "batch_id").distinct(), "sale_id").collect()
    ordered = sorted(rows, key=lambda r: (r.batch_id, r.sale_id))
    assert [r.store_id for r in ordered] == list(range(1000, 1000 + len(rows)))
    assert next_free == 1000 + len(rows)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again, _ = assign_ids(tables, next_id=1000)
        assert sorted(again.collect()) == sorted(keyed.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_cleaning_twice_leaves_one_row_per_sale(spark, small):
    jobs.clean_ticket_sales(spark, small)
    out = jobs.clean_ticket_sales(spark, small)
    store = TableStore.for_source(spark, small)
    clean = store.read("clean/ticket_sales")
    quarantine = store.read("quarantine/ticket_sales")
    distinct = load_tables(spark, small).ticket_sales.select("sale_id").distinct().count()
    assert clean.count() + quarantine.count() == distinct == out.count()
    assert clean.select("sale_id").distinct().count() == clean.count()
    assert clean.where(F.col("reason").isNotNull() | F.col("sale_date").isNull()).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
