"""Failure batches with mechanic dispatch in matching rounds."""

import datetime as dt
import os

import pytest

from conftest import data_dir
from models import dispatch_model
from tramlytics import jobs
from tramlytics.operators.dispatch import append_failures, contending_failures, dispatch_failures, match_rounds
from tramlytics.sources.tables import Tables

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]
D = dt.date(2025, 11, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sequential_model(spark, folder):
    folder = data_dir(folder)
    got = {r.failure_id: (r.batch_id, r.mechanic_id, r.status) for r in jobs.failure_dispatch(spark, folder).collect()}
    assert got == dispatch_model(folder)


def test_mechanic_in_two_depots_keeps_lowest_failure_then_next_round_fills():
    # Mechanic 1 works at depots 10 and 20 and ranks first in both; 2 works at 20 only.
    pairs = match_rounds([(100, 10), (101, 20)], [(1, 10), (1, 20), (2, 20)])
    assert sorted(pairs) == [(100, 1), (101, 2)]


def _staff(spark, failures):
    employees = [
        (1, "A", "B", "00000000001", D, D, None, None, None, "E", [10, 20], None),
        (2, "C", "D", "00000000002", D, D, None, None, None, "E", [20], None),
        (3, "E", "F", "00000000003", D, D, None, "B", [1], None, None, None),
    ]
    vehicles = [(5, 1, D, D, [20, 10]), (6, 1, D, D, [20]), (7, 1, D, D, [])]
    return Tables.from_rows(spark, {"employees": employees, "vehicles": vehicles, "vehicle_failures": failures})


def test_batches_apply_in_order_and_busy_mechanics_stay_busy(spark):
    failures = [
        (1, 1, 5, None, D, None, "x"),   # home depot 10 -> mechanic 1
        (2, 1, 6, 2, D, None, "x"),      # preassigned open: mechanic 2 busy
        (3, 2, 6, None, D, None, "x"),   # depot 20, everyone busy
        (4, 2, 7, None, D, None, "x"),   # vehicle without depot
        (5, 3, 6, None, D, D, "x"),      # already repaired
        (6, 4, 6, 3, D, None, "x"),      # employee 3 is no mechanic: batch rejected
    ]
    outcome, appended = dispatch_failures(_staff(spark, failures))
    got = {r.failure_id: (r.mechanic_id, r.status) for r in outcome.collect()}
    assert got == {
        1: (1, "assigned"),
        2: (2, "preassigned"),
        3: (None, "no_free_mechanic"),
        4: (None, "no_free_mechanic"),
        5: (None, "already_repaired"),
        6: (3, "rejected"),
    }
    assert sorted(r.failure_id for r in appended.collect()) == [1, 2, 3, 4, 5]


def test_append_rejects_whole_batches_with_broken_references(spark):
    failures = [(1, 1, 5, None, D, None, None), (2, 1, 99, None, D, None, None), (3, 2, 6, 1, D, D - dt.timedelta(days=3), None)]
    outcome, appended = append_failures(_staff(spark, failures))
    got = {r.failure_id: r.status for r in outcome.collect()}
    assert got == {1: "rejected", 2: "rejected", 3: "accepted"}
    assert [r.mechanic_id for r in appended.collect()] == [1]


def test_matching_step_is_bounded_by_staff(spark):
    pending = spark.range(1000).selectExpr("id % 50 AS batch_id", "id AS failure_id", "id % 3 AS depot_id")
    staff = spark.createDataFrame([(1, 0, 99), (2, 0, 99), (2, 1, 99), (3, 2, 0)], "employee_id long, depot_id long, busy_from long")
    kept = {(r.depot_id, r.batch_id, r.failure_id) for r in contending_failures(pending, staff).collect()}
    assert kept == {(0, 0, 0), (0, 0, 150), (1, 0, 100)}
