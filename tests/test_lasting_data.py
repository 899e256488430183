"""Feeds stored as folders, late batches, changed verdicts and ids that go on."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of
from tramlytics import jobs
from tramlytics.operators import estimates, lookups, stock
from tramlytics.sources.store import TableStore
from tramlytics.sources.tables import load_tables, read_table


def test_feed_stored_as_a_folder_streams_all_rows_late_batches_too(spark, small, tmp_path):
    feed = str(tmp_path / "feed")
    sales = read_table(spark, f"{small}/ticket_sales.parquet", "ticket_sales")
    middle = sales.approxQuantile("batch_id", [0.5], 0.0)[0]
    sales.where(F.col("batch_id") > middle).coalesce(1).write.parquet(f"{feed}/ticket_sales.parquet")
    jobs.ticket_sale_stream(spark, small, feed_folder=feed)
    sales.where(F.col("batch_id") <= middle).coalesce(1).write.mode("append").parquet(f"{feed}/ticket_sales.parquet")
    outcome = jobs.ticket_sale_stream(spark, small, feed_folder=feed)
    assert outcome.select("batch_id").distinct().count() == sales.select("batch_id").distinct().count()

    store = TableStore.for_source(spark, small)
    accepted = outcome.where("status = 'accepted'").agg(F.sum("requested")).first()[0]
    assert store.read("ticket_sale_stream/ticket_sales").agg(F.sum("quantity")).first()[0] == accepted
    before = load_tables(spark, small).tickets.agg(F.sum("total_number")).first()[0]
    assert before - store.read("ticket_sale_stream/tickets").agg(F.sum("total_number")).first()[0] == accepted


def test_verdicts_of_many_scarce_tickets_match_going_through_batches(spark):
    rows = [(b, t, (b * 7 + t * 3) % 5 + 1) for b in range(60) for t in range(12) if (b + t) % 3]
    left = {t: 20 + 9 * t for t in range(12)}
    demand = spark.createDataFrame([(b, t, q, q, True) for b, t, q in rows], "batch_id long, ticket_id long, requested long, largest_row long, valid boolean")
    opening = spark.createDataFrame(list(left.items()), "ticket_id long, stock long")
    expected = []
    for b in range(60):
        asked = {t: q for x, t, q in rows if x == b}
        if all(q <= left[t] for t, q in asked.items()):
            expected.append(b)
            for t, q in asked.items():
                left[t] -= q
    assert sorted(r[0] for r in stock.accepted_batches(demand, opening).collect()) == expected
    for in_turn in (0, 100):
        assert sorted(r[0] for r in stock.accepted_batches(demand, opening, in_turn=in_turn).collect()) == expected


def test_row_that_changes_sides_leaves_the_other_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    old = spark.createDataFrame([(1, "bad"), (2, "bad")], "id long, reason string")
    store.upsert("quarantine", old, "id")
    now = spark.createDataFrame([(1, None)], "id long, reason string")
    left = store.upsert("quarantine", now.where("reason is not null"), "id", replaced=now)
    assert rows_of(left) == [(2, "bad")]


def test_new_staff_get_ids_above_those_in_use(spark, small):
    employee = load_tables(spark, small).employees.agg(F.max("employee_id")).first()[0]
    # A made-up hiring request.
    request = [(1, "Jan", "Nowak", "99999999999", dt.date(1990, 1, 1), dt.date(2025, 1, 1), 5000, "Kierowca", "D")]
    schema = "seq long, first_name string, last_name string, pesel string, date_of_birth date, date_of_employment date, salary int, role string, details string"
    requests = spark.createDataFrame(request, schema).withColumn("salary", F.col("salary").cast("decimal(19,4)"))
    assert jobs.onboard_employees(spark, small, requests).first()["new_id"] == employee + 1


def test_keys_go_on_from_the_last_load(spark, small):
    first = jobs.assign_ids(spark, small).agg(F.max("store_id")).first()[0]
    assert jobs.assign_ids(spark, small, resume=True).agg(F.min("store_id")).first()[0] == first + 1


def test_null_bounds_and_unknown_types(spark, small):
    tables = load_tables(spark, small)
    assert lookups.ticket_sales_report(tables, start=None).count() == 0
    odd = tables.with_table("vehicles", tables.vehicles.withColumn("type_id", F.when(F.col("vehicle_id") > 0, F.col("type_id")).otherwise(-1)))
    assert estimates.vehicle_snapshots(odd, [dt.date(2025, 1, 1)]).where("is_tram is null").count() == 0
    pairs = estimates.monthly_demand(tables).select("line_id", "ticket_id").distinct()
    assert estimates.ticket_demand_forecast(tables).count() == pairs.count()


def test_callers_batches_build_on_each_other(spark, small):
    tables = load_tables(spark, small)
    ticket = tables.tickets.orderBy("ticket_id").first()
    line = tables.transit_lines.first()["line_id"]
    left = ticket["total_number"]

    def sell(batch, quantity, **how):
        # Made-up sales of one batch.
        row = tables.ticket_sales.limit(1).select(
            *(F.lit(v).cast(tables.ticket_sales.schema[c].dataType).alias(c) for c, v in
              [("sale_id", batch), ("batch_id", batch), ("ticket_id", ticket["ticket_id"]), ("quantity", quantity), ("line_id", line)]),
            "sale_date", "recorded_at",
        )
        return jobs.ticket_sale_batches(spark, small, row, **how).first()

    assert sell(1, left - 1)["status"] == "accepted"
    assert sell(2, 2, resume=True)["status"] == "insufficient_stock"
    assert sell(3, 1, resume=True)["status"] == "accepted"
    assert TableStore.for_source(spark, small).read("ticket_sale_batches/ticket_sales").count() == 2


def test_mechanics_stay_busy_between_calls(spark, small):
    failures = load_tables(spark, small).vehicle_failures
    middle = failures.approxQuantile("batch_id", [0.5], 0.0)[0]
    whole = {(r.failure_id, r.mechanic_id, r.status) for r in jobs.failure_dispatch(spark, small).collect()}
    first = jobs.failure_dispatch(spark, small, failures.where(F.col("batch_id") <= middle)).collect()
    rest = jobs.failure_dispatch(spark, small, failures.where(F.col("batch_id") > middle), resume=True).collect()
    assert {(r.failure_id, r.mechanic_id, r.status) for r in first + rest} == whole
