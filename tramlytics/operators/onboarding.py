"""Hiring: add employees with exactly one role from a batch of requests.

Requests are processed as if one at a time in ``seq`` order. A PESEL already
stored, or one that an earlier valid request in the batch takes, is a
duplicate; an unknown role is rejected next, then a row breaking a width
rule. Accepted requests get consecutive employee ids in ``seq`` order. The
employee and its role data are one row, so both are written or neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import text_length
from tramlytics.plans.ordering import consecutive_index
from tramlytics.sources.schemas import SCHEMAS

ROLE_NAMES = ("Kierowca", "Mechanik", "Kontroler")  # driver, mechanic, inspector
DETAIL_WIDTH = {"Kierowca": 10, "Mechanik": 1, "Kontroler": 10}

REQUEST_COLUMNS = [
    "seq", "first_name", "last_name", "pesel", "date_of_birth", "date_of_employment", "salary", "role", "details",
]


def onboard_employees(requests: DataFrame, existing: DataFrame, next_id=0):
    """Apply hiring requests to ``existing`` employees.

    Returns (new employees table, outcome with seq, status, new_id).
    """
    known = existing.select("pesel").distinct().withColumn("_known", F.lit(True))
    r = requests.join(known, "pesel", "left")
    width = F.coalesce(
        F.when(F.col("role") == "Mechanik", 1).when(F.col("role").isin(*ROLE_NAMES), 10), F.lit(10)
    )
    role_ok = F.col("role").isNotNull() & F.col("role").isin(*ROLE_NAMES)
    row_ok = (
        (text_length("pesel") <= 11)
        & (text_length("first_name") <= 128)
        & (text_length("last_name") <= 128)
        & (F.coalesce(text_length("details"), F.lit(0)) <= width)
    )
    r = r.withColumn("_valid", role_ok & row_ok & F.col("_known").isNull())
    first_ok = r.where("_valid").groupBy("pesel").agg(F.min("seq").alias("_first_ok"))
    r = r.join(first_ok, "pesel", "left")
    status = (
        F.when(F.col("_known") | (F.col("seq") > F.col("_first_ok")), "duplicate_pesel")
        .when(~role_ok, "invalid_role")
        .when(~row_ok, "invalid_row")
        .otherwise("accepted")
    )
    r = r.withColumn("status", status)
    accepted = consecutive_index(r.where(F.col("status") == "accepted"), ["seq"], start=next_id, name="new_id")
    outcome = r.select("seq", "status").join(accepted.select("seq", "new_id"), "seq", "left")
    rows = accepted.select(
        F.col("new_id").alias("employee_id"), "first_name", "last_name", "pesel", "date_of_birth",
        "date_of_employment", "salary",
        F.when(F.col("role") == "Kierowca", F.col("details")).alias("driver_license"),
        F.when(F.col("role") == "Kierowca", F.array().cast("array<bigint>")).alias("driver_line_ids"),
        F.when(F.col("role") == "Mechanik", F.col("details")).alias("mechanic_specialization"),
        F.when(F.col("role") == "Mechanik", F.array().cast("array<bigint>")).alias("mechanic_depot_ids"),
        F.when(F.col("role") == "Kontroler", F.col("details")).alias("inspector_languages"),
    )
    schema = SCHEMAS["employees"]
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return existing.unionByName(rows), outcome.select("seq", "status", "new_id")
