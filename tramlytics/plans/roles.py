"""Staff roles.

An employee holds a role when that role's columns are not null: drivers have
a licence, mechanics a specialization, inspectors languages. A person may hold
several roles or none. Depot and line assignments are arrays on the employee
row; exploding them gives the bridge tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE_COLUMNS = {
    "Drivers": "driver_license",
    "Mechanics": "mechanic_specialization",
    "Inspectors": "inspector_languages",
}


def role_count(prefix="") -> "F.Column":
    return sum(F.col(prefix + c).isNotNull().cast("int") for c in ROLE_COLUMNS.values())


def inspector_ids(tables) -> DataFrame:
    return tables.employees.where(F.col("inspector_languages").isNotNull()).select("employee_id")


def mechanic_ids(tables) -> DataFrame:
    return tables.employees.where(F.col("mechanic_specialization").isNotNull()).select("employee_id")


def driver_ids(tables) -> DataFrame:
    return tables.employees.where(F.col("driver_license").isNotNull()).select("employee_id")


def role_rows(tables, with_none=False) -> DataFrame:
    """One row per employee and role held (worker_type), plus all employee columns.

    With ``with_none`` an employee holding no role gets one row of type 'none'.
    """
    emp = tables.employees
    types = [F.when(F.col(c).isNotNull(), F.lit(name)) for name, c in ROLE_COLUMNS.items()]
    held = F.filter(F.array(*types), lambda x: x.isNotNull())
    if with_none:
        held = F.when(F.size(held) == 0, F.array(F.lit("none"))).otherwise(held)
    return emp.select("*", F.explode(held).alias("worker_type"))


def mechanic_depots(tables) -> DataFrame:
    """Distinct (employee_id, depot_id) pairs of mechanics and the depots they work at."""
    return (
        tables.employees.where(F.col("mechanic_specialization").isNotNull())
        .select("employee_id", F.explode("mechanic_depot_ids").alias("depot_id"))
        .where(F.col("depot_id").isNotNull())
        .distinct()
    )


def vehicle_depots(tables) -> DataFrame:
    """Distinct (vehicle_id, depot_id) pairs of vehicles and their host depots."""
    return (
        tables.vehicles.select("vehicle_id", F.explode("depot_ids").alias("depot_id"))
        .where(F.col("depot_id").isNotNull())
        .distinct()
    )


def home_depots(tables) -> DataFrame:
    """Each vehicle's home depot: the lowest id in depot_ids (null when none)."""
    return tables.vehicles.select("vehicle_id", F.array_min("depot_ids").alias("home_depot"))
