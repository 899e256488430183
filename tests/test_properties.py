"""Invariants of the batch-ordered write jobs on real and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tramlytics.operators.dispatch import dispatch_failures
from tramlytics.operators.stock import apply_sale_batches
from tramlytics.plans.roles import home_depots, mechanic_depots
from tramlytics.sources.tables import load_tables

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("check", ["total", "row"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_plus_accepted_sales_equals_opening_stock(spark, folder, check):
    tables = load_tables(spark, data_dir(folder))
    _, final, appended = apply_sale_batches(tables, check)
    sold = {r.ticket_id: r.q for r in appended.groupBy("ticket_id").agg(F.sum("quantity").alias("q")).collect()}
    opening = {r.ticket_id: r.total_number for r in tables.tickets.collect()}
    closing = {r.ticket_id: r.total_number for r in final.collect()}
    assert closing == {t: n - sold.get(t, 0) for t, n in opening.items()}
    assert appended.select("sale_id").distinct().count() == appended.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_dispatch_never_double_books_or_leaves_a_free_match(spark, folder):
    tables = load_tables(spark, data_dir(folder))
    outcome, appended = dispatch_failures(tables)
    assigned = outcome.where(F.col("status") == "assigned")
    assert assigned.groupBy("mechanic_id").count().where(F.col("count") > 1).count() == 0
    # A mechanic holding an open failure when an assignment happened must not receive it.
    open_held = appended.where(F.col("repair_date").isNull() & F.col("mechanic_id").isNotNull())
    first_busy = open_held.groupBy("mechanic_id").agg(F.min("batch_id").alias("busy_from"))
    clash = assigned.join(
        outcome.where(F.col("status") == "preassigned").join(appended.where(F.col("repair_date").isNull()).select("failure_id"), "failure_id")
        .groupBy("mechanic_id").agg(F.min("batch_id").alias("pre_from")),
        "mechanic_id",
    ).where(F.col("pre_from") <= F.col("batch_id"))
    assert clash.count() == 0
    # After the last batch no unassigned pending failure sits at a depot with a never-busy mechanic.
    never_busy = mechanic_depots(tables).join(
        first_busy.select(F.col("mechanic_id").alias("employee_id")), "employee_id", "left_anti"
    )
    waiting = (
        outcome.where(F.col("status") == "no_free_mechanic")
        .join(appended.select("failure_id", "vehicle_id"), "failure_id")
        .join(home_depots(tables), "vehicle_id")
        .where(F.col("home_depot").isNotNull())
    )
    assert waiting.join(never_busy, waiting.home_depot == never_busy.depot_id).count() == 0
