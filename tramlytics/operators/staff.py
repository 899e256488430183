"""Staff structure: role anomalies, salary and age profiles, depot staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import full_years
from tramlytics.operators.reports import DEFAULT_AS_OF
from tramlytics.plans.roles import mechanic_depots, role_count, role_rows, vehicle_depots


def staff_role_anomalies(tables) -> DataFrame:
    """Employees holding no role or more than one."""
    e = tables.employees.select(
        "employee_id",
        role_count().cast("int").alias("roles"),
        F.col("driver_license").isNotNull().alias("is_driver"),
        F.col("mechanic_specialization").isNotNull().alias("is_mechanic"),
        F.col("inspector_languages").isNotNull().alias("is_inspector"),
    )
    return e.where(F.col("roles") != 1)


def salary_by_hire_year(tables) -> DataFrame:
    """Headcount and salary statistics per role and year of employment."""
    r = role_rows(tables, with_none=True)
    return r.groupBy("worker_type", F.year("date_of_employment").cast("int").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.round(F.avg("salary"), 2).cast("decimal(19,2)").alias("avg_salary"),
        F.min("salary").cast("decimal(19,4)").alias("min_salary"),
        F.max("salary").cast("decimal(19,4)").alias("max_salary"),
    )


def employee_age_profile(tables, as_of=None) -> DataFrame:
    """Headcount per role and ten-year age band on ``as_of``."""
    on = F.lit(as_of or DEFAULT_AS_OF).cast("date")
    r = role_rows(tables, with_none=True)
    band = (F.floor(full_years("date_of_birth", on) / 10) * 10).cast("int")
    return r.groupBy("worker_type", band.alias("age_band")).agg(F.count(F.lit(1)).alias("headcount"))


def depot_staffing(tables) -> DataFrame:
    """Distinct mechanics and vehicles per depot, and vehicles per mechanic."""
    mech = mechanic_depots(tables).groupBy("depot_id").agg(F.count(F.lit(1)).alias("mechanics"))
    veh = vehicle_depots(tables).groupBy("depot_id").agg(F.count(F.lit(1)).alias("vehicles"))
    out = tables.depots.join(mech, "depot_id", "left").join(veh, "depot_id", "left")
    m = F.coalesce(F.col("mechanics"), F.lit(0)).cast("bigint")
    v = F.coalesce(F.col("vehicles"), F.lit(0)).cast("bigint")
    return out.select(
        "depot_id",
        "depot_name",
        m.alias("mechanics"),
        v.alias("vehicles"),
        F.when(m > 0, v / m).cast("double").alias("vehicles_per_mechanic"),
    )


# Reference SQL (DuckDB) stating what staff_role_anomalies returns.
STAFF_ROLE_ANOMALIES_SQL = """
WITH r AS (
    SELECT employee_id, driver_license IS NOT NULL AS is_driver, mechanic_specialization IS NOT NULL AS is_mechanic,
           inspector_languages IS NOT NULL AS is_inspector
    FROM employees
)
SELECT employee_id,
       CAST(CAST(is_driver AS INTEGER) + CAST(is_mechanic AS INTEGER) + CAST(is_inspector AS INTEGER) AS INTEGER) AS roles,
       is_driver, is_mechanic, is_inspector
FROM r
WHERE CAST(is_driver AS INTEGER) + CAST(is_mechanic AS INTEGER) + CAST(is_inspector AS INTEGER) <> 1
"""

SALARY_BY_HIRE_YEAR_SQL = """
WITH roles AS (
    SELECT 'Drivers' AS worker_type, * FROM employees WHERE driver_license IS NOT NULL
    UNION ALL SELECT 'Mechanics', * FROM employees WHERE mechanic_specialization IS NOT NULL
    UNION ALL SELECT 'Inspectors', * FROM employees WHERE inspector_languages IS NOT NULL
    UNION ALL SELECT 'none', * FROM employees
        WHERE driver_license IS NULL AND mechanic_specialization IS NULL AND inspector_languages IS NULL
),
stats AS (
    SELECT worker_type, year(date_of_employment) AS hire_year, COUNT(*) AS n,
           SUM(CAST(salary * 10000 AS HUGEINT)) AS units, MIN(salary) AS lo, MAX(salary) AS hi
    FROM roles GROUP BY 1, 2
)
SELECT worker_type, CAST(hire_year AS INTEGER) AS hire_year, CAST(n AS BIGINT) AS headcount,
       CAST(CAST((units * 2 + n * 100) // (n * 200) AS DECIMAL(21, 0)) * 0.01 AS DECIMAL(19, 2)) AS avg_salary,
       CAST(lo AS DECIMAL(19, 4)) AS min_salary, CAST(hi AS DECIMAL(19, 4)) AS max_salary
FROM stats
"""

DEPOT_STAFFING_SQL = """
WITH works AS (
    SELECT DISTINCT employee_id, depot_id
    FROM (SELECT employee_id, unnest(mechanic_depot_ids) AS depot_id FROM employees
          WHERE mechanic_specialization IS NOT NULL) AS x
    WHERE depot_id IS NOT NULL
),
hosted AS (
    SELECT DISTINCT vehicle_id, depot_id
    FROM (SELECT vehicle_id, unnest(depot_ids) AS depot_id FROM vehicles) AS x WHERE depot_id IS NOT NULL
),
m AS (SELECT depot_id, COUNT(*) AS n FROM works GROUP BY 1),
v AS (SELECT depot_id, COUNT(*) AS n FROM hosted GROUP BY 1)
SELECT d.depot_id, d.depot_name, CAST(COALESCE(m.n, 0) AS BIGINT) AS mechanics,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS vehicles,
       CASE WHEN COALESCE(m.n, 0) > 0 THEN CAST(COALESCE(v.n, 0) AS DOUBLE) / m.n END AS vehicles_per_mechanic
FROM depots AS d LEFT JOIN m ON m.depot_id = d.depot_id LEFT JOIN v ON v.depot_id = d.depot_id
"""

# Full years from date_of_birth to the default as_of date (2025-12-31).
_AGE_SQL = (
    "year(DATE '2025-12-31') - year(date_of_birth) - CASE WHEN month(date_of_birth) > 12 "
    "OR (month(date_of_birth) = 12 AND day(date_of_birth) > 31) THEN 1 ELSE 0 END"
)

EMPLOYEE_AGE_PROFILE_SQL = """
WITH roles AS (
    SELECT 'Drivers' AS worker_type, date_of_birth FROM employees WHERE driver_license IS NOT NULL
    UNION ALL SELECT 'Mechanics', date_of_birth FROM employees WHERE mechanic_specialization IS NOT NULL
    UNION ALL SELECT 'Inspectors', date_of_birth FROM employees WHERE inspector_languages IS NOT NULL
    UNION ALL SELECT 'none', date_of_birth FROM employees
        WHERE driver_license IS NULL AND mechanic_specialization IS NULL AND inspector_languages IS NULL
)
SELECT worker_type, CAST(10 * floor((""" + _AGE_SQL + """) / 10.0) AS INTEGER) AS age_band,
       CAST(COUNT(*) AS BIGINT) AS headcount
FROM roles GROUP BY 1, 2
"""
