"""Sale batches against ticket stock: all or nothing per batch, in batch order."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from conftest import data_dir
from models import sale_batches_model
from tramlytics import jobs
from tramlytics.operators.stock import apply_sale_batches
from tramlytics.sources.tables import Tables

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]
T0 = dt.datetime(2024, 1, 1, 8, 0)


@pytest.mark.parametrize("check", ["total", "row"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sequential_model(spark, folder, check):
    folder = data_dir(folder)
    job = jobs.ticket_sale_batches if check == "total" else jobs.ticket_sale_batches_rowcheck
    got = {(r.batch_id, r.ticket_id): (r.requested, r.available, r.status) for r in job(spark, folder).collect()}
    expected, _ = sale_batches_model(folder, check)
    assert got == expected


def _bundle(spark, stock, sales):
    tickets = [(t, Decimal("3.0000"), 60, "standard", n) for t, n in stock.items()]
    lines = [(1, "1"), (2, "2")]
    rows = [(sid, b, t, q, ln, dt.date(2024, 1, 1), T0 + dt.timedelta(minutes=sid)) for sid, b, t, q, ln in sales]
    return Tables.from_rows(spark, {"tickets": tickets, "transit_lines": lines, "ticket_sales": rows})


def test_total_check_blocks_a_batch_that_oversells_across_rows(spark):
    # Ticket 0 has 5 left; batch 1 asks 3 + 3 in two rows, batch 2 asks 5.
    tables = _bundle(spark, {0: 5}, [(1, 1, 0, 3, 1), (2, 1, 0, 3, 1), (3, 2, 0, 5, 2)])
    outcome, stock, appended = apply_sale_batches(tables, "total")
    got = {(r.batch_id, r.status, r.available) for r in outcome.collect()}
    assert got == {(1, "insufficient_stock", 5), (2, "accepted", 5)}
    assert [r.total_number for r in stock.collect()] == [0]
    assert sorted(r.sale_id for r in appended.collect()) == [3]


def test_row_check_lets_a_batch_oversell_and_stock_go_negative(spark):
    tables = _bundle(spark, {0: 5}, [(1, 1, 0, 3, 1), (2, 1, 0, 3, 1), (3, 2, 0, 1, 2)])
    outcome, stock, _ = apply_sale_batches(tables, "row")
    got = {(r.batch_id, r.status, r.available) for r in outcome.collect()}
    assert got == {(1, "accepted", 5), (2, "insufficient_stock", -1)}
    assert [r.total_number for r in stock.collect()] == [-1]


def test_stock_test_comes_before_constraints_and_replays_count_once(spark):
    # Batch 1 names an unknown line and asks too much; batch 2 is a replayed sale
    # (same sale_id twice) that exactly empties the stock.
    tables = _bundle(spark, {0: 4}, [(1, 1, 0, 9, 7), (2, 2, 0, 4, 1), (2, 2, 0, 4, 1)])
    outcome, stock, _ = apply_sale_batches(tables, "total")
    got = {(r.batch_id, r.requested, r.status) for r in outcome.collect()}
    assert got == {(1, 9, "insufficient_stock"), (2, 4, "accepted")}
    assert [r.total_number for r in stock.collect()] == [0]


def test_unknown_ticket_has_no_available_stock(spark):
    tables = _bundle(spark, {0: 4}, [(1, 1, 0, 1, 1), (2, 1, 99, 1, 1)])
    outcome, _, _ = apply_sale_batches(tables, "total")
    got = {(r.ticket_id, r.available, r.status) for r in outcome.collect()}
    assert got == {(0, 4, "constraint_violation"), (99, None, "constraint_violation")}
