"""Lasting books, dispatch by specialization and merged feeds against sequential models."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from models import preferring_dispatch_model, sale_batches_model
from tramlytics import jobs
from tramlytics.operators.dispatch import dispatch_failures
from tramlytics.sources.tables import Tables, load_tables, read_table

# Made-up people to hire.
PEOPLE = [
    (1, "11111111111", 1950, "Kierowca", "D"), (2, "22222222222", 1990, "Mechanik", "a"), (3, "11111111111", 1991, "Kierowca", "D"),
    (4, "33333333333", 1955, "Kontroler", "pl"), (5, "44444444444", 1980, "Pilot", "x"),
]
REQUESTS = (
    "seq long, pesel string, date_of_birth date, role string, details string, first_name string, last_name string, "
    "date_of_employment date, salary int"
)


def requests(spark, people):
    rows = [(seq, pesel, dt.date(born, 1, 1), role, details, "A", "B", dt.date(2020, 1, 1), 100 * seq) for seq, pesel, born, role, details in people]
    return spark.createDataFrame(rows, REQUESTS).withColumn("salary", F.col("salary").cast("decimal(19,4)"))


def test_ids_and_pesels_over_hirings_and_removals(spark, small):
    book = jobs.staff_book(spark, small, "ids")
    first = {r["seq"]: (r["status"], r["new_id"]) for r in book.hire(requests(spark, PEOPLE)).collect()}
    assert first == {1: ("accepted", 0), 2: ("accepted", 1), 3: ("duplicate_pesel", None), 4: ("accepted", 2), 5: ("invalid_role", None)}
    gone = book.remove(spark.createDataFrame([(0,), (2,), (77,)], "employee_id long"))
    assert rows_of(gone) == [(0,), (2,)]
    # The highest id is free, but not given out again; a removed employee's PESEL is.
    second = jobs.staff_book(spark, small, "ids").hire(requests(spark, [(9, *PEOPLE[0][1:]), (8, *PEOPLE[1][1:])]))
    assert rows_of(second) == [(8, 2, "duplicate_pesel", None), (9, 2, "accepted", 3)]
    assert rows_of(book.history().where("removed"), ["seq", "new_id"]) == [(1, 0), (4, 2)]
    assert {r["worker_type"]: r["max_salary"] for r in book.salaries().collect() if r["max_salary"]} == {"Drivers": 900, "Mechanics": 200}


def test_change_that_fails_halfway_leaves_both_tables(spark, small, monkeypatch):
    tables = load_tables(spark, small)
    book = jobs.sales_book(spark, small, "halfway")
    low, middle = tables.ticket_sales.approxQuantile("batch_id", [0.3, 0.6], 0.0)
    upload = lambda a, b: tables.ticket_sales.where((F.col("batch_id") >= a) & (F.col("batch_id") < b))
    book.add(upload(0, low))
    before = rows_of(book.position())
    written = book.log._part

    def break_off(epoch, attempt, kind, name):
        if kind == "log":  # the stock is written by then
            raise OSError("made up: the disk is full")
        return written(epoch, attempt, kind, name)

    with monkeypatch.context() as patch:
        patch.setattr(book.log, "_part", break_off)
        with pytest.raises(OSError):
            book._change({"tickets": tables.tickets.limit(0)}, {"ticket_sales": upload(low, middle)})
    again = jobs.sales_book(spark, small, "halfway")
    assert rows_of(again.position()) == before
    again.add(upload(0, middle))  # repeats the first upload
    once = jobs.sales_book(spark, small, "once")
    once.add(upload(0, middle))
    assert rows_of(book.position()) == rows_of(once.position()) != before


def test_uploads_year_by_year(spark, small):
    tables = load_tables(spark, small)
    opening = {r["ticket_id"]: (r["total_number"], r["price"]) for r in tables.tickets.collect()}
    rows = jobs.successive_sale_uploads(spark, small).collect()
    sold = {}
    for r in sorted(rows, key=lambda r: r["upload_year"]):
        total, price = opening[r["ticket_id"]]
        assert r["sold"] + r["stock"] == total and r["earnings"] == Decimal(r["sold"]) * price
        assert r["sold"] >= sold.get(r["ticket_id"], 0)
        sold[r["ticket_id"]] = r["sold"]
    _, left = sale_batches_model(small)  # batch ids rise with the years
    assert {t: opening[t][0] - n for t, n in sold.items()} == left


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dispatch_by_specialization_matches_serving_one_by_one(spark, folder):
    found = jobs.mechanic_dispatch_by_specialization(spark, data_dir(folder))
    got = {r["failure_id"]: (r["batch_id"], r["mechanic_id"], r["status"], r["suited"]) for r in found.collect()}
    assert got == preferring_dispatch_model(load_tables(spark, data_dir(folder)))


def test_scarce_mechanics_of_shared_depots(spark):
    rng = random.Random(4)
    day = dt.date(2025, 1, 1)
    staff = [(i, "A", "B", str(i), day, day, Decimal(1), None, None, rng.choice("Mkx "), rng.sample(range(6), rng.randrange(3)), None) for i in range(40)]
    tables = Tables.from_rows(spark, {
        "employees": staff,
        "vehicle_types": [(0, "", "A", 1), (1, "", "t ", 1)],
        "vehicles": [(i, i % 3, day, day, [i % 7, 6]) for i in range(21)],
        "specializations": [(0, "m", "A"), (1, "K", "T"), (2, "X", "A"), (3, "x", "T")],
        "vehicle_failures": [(i, i // 6, rng.randrange(21), rng.choice([None] * 9 + [3]), day, rng.choice([None, None, day]), None) for i in range(150)],
    })
    outcome, _ = dispatch_failures(tables, by_specialization=True)
    got = {r["failure_id"]: (r["batch_id"], r["mechanic_id"], r["status"], r["suited"]) for r in outcome.collect()}
    expected = preferring_dispatch_model(tables)
    assert got == expected and {x[3] for x in expected.values()} == {None, True, False}


def test_availability_whatever_the_order_of_both_feeds(spark, small, tmp_path):
    expected, results = rows_of(jobs.vehicle_availability_stream(spark, small)), []
    for part in range(3):
        for table, key in (("vehicle_failures", "failure_id"), ("failure_updates", "update_id")):
            rows = read_table(spark, f"{small}/{table}.parquet", table)
            wanted = F.pmod(F.xxhash64(key, F.lit(table)), F.lit(3)) >= part  # later files repeat earlier rows
            rows.where(wanted if part == 2 else wanted & (F.pmod(F.xxhash64(key, F.lit(table)), F.lit(3)) <= 1)).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/{table}.parquet")
        results.append(rows_of(jobs.vehicle_availability_stream(spark, small, feed_folder=str(tmp_path), max_files_per_trigger=1)))
    assert results[-1] == expected != results[0]
