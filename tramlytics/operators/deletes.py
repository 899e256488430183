"""Deleting staff and retiring parents under the declared delete rules.

Deleting an employee removes all of its role data (roles are columns of the
employee row, assignments are arrays on it). Inspection and failure history
is kept with the person blanked. Every other parent (lines, stops, line
stops, vehicle types, depots, tickets, vehicles) may only be deleted while no
row refers to it. Each operator returns the new table bundle and an outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.plans.roles import ROLE_COLUMNS, role_count

# Child rows that block deleting a parent: parent -> [(child, column, is array)].
RESTRICTING = {
    "transit_lines": [("line_stops", "line_id", False), ("ticket_sales", "line_id", False),
                      ("ticket_checks", "line_id", False), ("employees", "driver_line_ids", True)],
    "stops": [("line_stops", "stop_id", False)],
    "line_stops": [("timetables", "line_stop_id", False)],
    "vehicle_types": [("vehicles", "type_id", False)],
    "depots": [("vehicles", "depot_ids", True), ("employees", "mechanic_depot_ids", True)],
    "tickets": [("ticket_sales", "ticket_id", False)],
    "vehicles": [("vehicle_failures", "vehicle_id", False)],
}


def _ids(ids: DataFrame) -> DataFrame:
    return ids.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()


def cascade_delete(tables, ids: DataFrame):
    """Delete employees (``ids``: employee_id) and all their role data and assignments."""
    ids = _ids(ids)
    emp = tables.employees
    deleted = emp.join(ids, "employee_id", "left_semi")
    outcome = deleted.select(
        "employee_id",
        role_count().cast("int").alias("roles"),
        F.coalesce(F.size("driver_line_ids"), F.lit(0)).cast("int").alias("line_assignments"),
        F.coalesce(F.size("mechanic_depot_ids"), F.lit(0)).cast("int").alias("depot_assignments"),
    )
    outcome = outcome.withColumn(
        "line_assignments", F.greatest("line_assignments", F.lit(0))
    ).withColumn("depot_assignments", F.greatest("depot_assignments", F.lit(0)))
    return tables.with_table("employees", emp.join(ids, "employee_id", "left_anti")), outcome


def _blank(df: DataFrame, col: str, ids: DataFrame) -> DataFrame:
    gone = ids.select(F.col("employee_id").alias(col), F.lit(True).alias("_gone"))
    cols = df.columns
    joined = df.join(gone, col, "left")
    return joined.select(*[F.when(F.col("_gone"), None).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c == col else F.col(c) for c in cols])


def set_null_on_delete(tables, ids: DataFrame):
    """Blank deleted employees (``ids``: employee_id) in inspection and failure history; keep the rows."""
    ids = _ids(ids)
    pairs = ids.select(F.col("employee_id").alias("_old"))
    checks = tables.ticket_checks.join(pairs, F.col("inspector_id") == F.col("_old")).select(
        F.lit("ticket_checks").alias("table_name"), F.col("check_id").alias("row_key"), F.col("_old").alias("old_id")
    )
    failures = tables.vehicle_failures.join(pairs, F.col("mechanic_id") == F.col("_old")).select(
        F.lit("vehicle_failures").alias("table_name"), F.col("failure_id").alias("row_key"), F.col("_old").alias("old_id")
    )
    new = tables.with_table("ticket_checks", _blank(tables.ticket_checks, "inspector_id", ids)).with_table(
        "vehicle_failures", _blank(tables.vehicle_failures, "mechanic_id", ids)
    )
    return new, checks.unionByName(failures)


def restrict_delete(tables, ids: DataFrame, parent="vehicles") -> DataFrame:
    """Rows that block deleting the given parents; an empty result allows the delete.

    ``ids`` holds the parent's key column. For vehicles the blockers are
    returned as (vehicle_id, failure_id); for other parents as
    (child_table, parent_id, child_key).
    """
    key = tables[parent].columns[0]
    ids = ids.select(F.col(key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    frames = []
    for child, col, is_array in RESTRICTING[parent]:
        c = tables[child]
        ref = F.explode(col) if is_array else F.col(col)
        refs = c.select(F.col(c.columns[0]).alias("_child"), ref.alias("_parent"))
        hit = refs.join(ids, "_parent", "left_semi")
        frames.append(hit.select(F.lit(child).alias("child_table"), "_parent", "_child").distinct() if is_array
                      else hit.select(F.lit(child).alias("child_table"), "_parent", "_child"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if parent == "vehicles":
        return out.select(F.col("_parent").alias("vehicle_id"), F.col("_child").alias("failure_id"))
    return out.select("child_table", F.col("_parent").alias("parent_id"), F.col("_child").alias("child_key"))


def _remove_role(tables, role: str, ids: DataFrame):
    """Remove the employees among ``ids`` holding ``role``, with all their roles."""
    ids = _ids(ids)
    holders = tables.employees.where(F.col(ROLE_COLUMNS[role]).isNotNull())
    removed = holders.join(ids, "employee_id", "left_semi")
    removed_ids = removed.select("employee_id")
    checks_n = tables.ticket_checks.groupBy(F.col("inspector_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("checks_blanked")
    )
    failures_n = tables.vehicle_failures.groupBy(F.col("mechanic_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("failures_blanked")
    )
    outcome = (
        removed.select("employee_id", role_count().cast("int").alias("roles"))
        .join(checks_n, "employee_id", "left")
        .join(failures_n, "employee_id", "left")
        .select(
            "employee_id",
            "roles",
            F.coalesce(F.col("checks_blanked"), F.lit(0)).cast("bigint").alias("checks_blanked"),
            F.coalesce(F.col("failures_blanked"), F.lit(0)).cast("bigint").alias("failures_blanked"),
        )
    )
    new = tables.with_table("employees", tables.employees.join(removed_ids, "employee_id", "left_anti"))
    new = new.with_table("ticket_checks", _blank(tables.ticket_checks, "inspector_id", removed_ids))
    new = new.with_table("vehicle_failures", _blank(tables.vehicle_failures, "mechanic_id", removed_ids))
    return new, outcome


def remove_drivers(tables, ids: DataFrame):
    """Remove drivers with their employee rows, assignments and other roles."""
    return _remove_role(tables, "Drivers", ids)


def remove_mechanics(tables, ids: DataFrame):
    """Remove mechanics; their failures remain, unassigned."""
    return _remove_role(tables, "Mechanics", ids)


def remove_inspectors(tables, ids: DataFrame):
    """Remove inspectors; their inspections remain with the inspector blanked."""
    return _remove_role(tables, "Inspectors", ids)
