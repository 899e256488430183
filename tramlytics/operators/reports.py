"""The eight standing reports and the two per-id business calculations.

Each report aggregates the facts first and joins the result onto the
dimension it reports on, so that joins see one row per group rather than one
per fact. Dense grids (every inspector x year, every ticket x year x month)
are built from the distinct periods found in the aggregated facts; their size
is bounded by the number of calendar periods, so they are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import next_inspection
from tramlytics.plans.cleaning import GOOD_CHECKS_SQL, GOOD_SALES_SQL, good_checks, good_sales, valid_sale_rows
from tramlytics.plans.roles import ROLE_COLUMNS, inspector_ids

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def broken_vehicles(tables) -> DataFrame:
    """Failures not repaired yet, one row per failure."""
    return tables.vehicle_failures.where(F.col("repair_date").isNull()).select(
        "failure_id", "vehicle_id", "mechanic_id", "report_date", "repair_date", "description"
    )


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a calendar column (years or month numbers).

    Calendar values are few whatever the data volume (one per year of
    history, at most twelve months), so they are fetched as a list and the
    dense report grids are built by exploding them on each row, not by a join.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect())


def _each(name: str, values: list):
    return F.explode(F.array(*[F.lit(v) for v in values]).cast("array<int>")).alias(name)


def inspector_fines_by_year(tables) -> DataFrame:
    """Fines of every current inspector in every year seen in the checks, zero-filled."""
    checks = good_checks(tables).withColumn("year", F.year("check_date"))
    per_year = checks.groupBy("inspector_id", "year").agg(F.sum("number_of_fines").alias("fines"))
    grid = inspector_ids(tables).select(
        F.col("employee_id").alias("inspector_id"), _each("year", _distinct_values(checks, "year"))
    )
    return grid.join(per_year, ["inspector_id", "year"], "left").select(
        "inspector_id",
        F.col("year").cast("int"),
        F.coalesce(F.col("fines"), F.lit(0)).cast("bigint").alias("total_fines"),
    )


def salary_stats_by_worker_type(tables) -> DataFrame:
    """Salary statistics per role; always three rows, nulls for an empty role."""
    spark = tables.spark
    emp = tables.employees
    per_role = None
    for name, col in ROLE_COLUMNS.items():
        stats = emp.where(F.col(col).isNotNull()).agg(
            F.avg("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            F.sum("salary").alias("total_salary"),
        ).withColumn("worker_type", F.lit(name))
        per_role = stats if per_role is None else per_role.unionByName(stats)
    order = spark.createDataFrame(
        [("Mechanics", 0), ("Inspectors", 1), ("Drivers", 2)], "worker_type string, _o int"
    )
    return (
        order.join(per_role, "worker_type", "left")
        .orderBy("_o")
        .select(
            "worker_type",
            F.round("avg_salary", 2).cast("decimal(19,2)").alias("avg_salary"),
            F.col("min_salary").cast("decimal(19,4)"),
            F.col("max_salary").cast("decimal(19,4)"),
            F.col("total_salary").cast("decimal(29,4)"),
        )
    )


def ticket_sales_summary(tables) -> DataFrame:
    """Tickets sold and earnings per ticket over every year seen x every month seen."""
    sales = good_sales(tables).select(
        "ticket_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "quantity"
    )
    per_month = sales.groupBy("ticket_id", "year", "month").agg(F.sum("quantity").alias("sold"))
    # Which years and months occur does not depend on replays, so they come
    # from the valid rows with a map-side distinct instead of a second dedupe.
    seen = valid_sale_rows(tables).select(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
    years, months = _distinct_values(seen, "year"), _distinct_values(seen, "month")
    grid = tables.tickets.select("ticket_id", "price", _each("year", years)).select(
        "*", _each("month", months)
    )
    out = grid.join(per_month, ["ticket_id", "year", "month"], "left").withColumn(
        "amount_sold", F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "ticket_id",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "amount_sold",
        (F.col("amount_sold") * F.col("price")).cast("decimal(29,4)").alias("total_earnings"),
    )


def fines_per_line(tables) -> DataFrame:
    return good_checks(tables).groupBy("line_id").agg(F.sum("number_of_fines").alias("fines"))


def line_fines_summary(tables) -> DataFrame:
    """All-time fines per line, zero for a line never inspected."""
    return tables.transit_lines.join(fines_per_line(tables), "line_id", "left").select(
        "line_id", "line_name", F.coalesce(F.col("fines"), F.lit(0)).cast("bigint").alias("number_of_fines")
    )


def fines_summary_by_month(tables) -> DataFrame:
    """Fines per month number, all years merged; months without checks are absent."""
    return (
        good_checks(tables)
        .groupBy(F.month("check_date").alias("month"))
        .agg(F.sum("number_of_fines").cast("bigint").alias("number_of_fines"))
        .select(F.col("month").cast("int"), "number_of_fines")
    )


def failure_counts(tables) -> DataFrame:
    return tables.vehicle_failures.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("failures"))


def vehicle_next_inspection(tables) -> DataFrame:
    """Next technical inspection date of every vehicle."""
    v = tables.vehicles.join(failure_counts(tables), "vehicle_id", "left")
    return v.select(
        "vehicle_id",
        "last_inspection_date",
        next_inspection("last_inspection_date", "production_date", "failures").alias(
            "next_inspection_date"
        ),
    )


def next_inspection_date(tables, ids: DataFrame | None = None) -> DataFrame:
    """Next inspection date for a set of vehicle ids; null for an id that is no vehicle.

    ``ids`` is a DataFrame with a ``vehicle_id`` column; by default every
    distinct vehicle named by a failure report.
    """
    if ids is None:
        ids = tables.vehicle_failures.select("vehicle_id")
    ids = ids.select("vehicle_id").where(F.col("vehicle_id").isNotNull()).distinct()
    known = vehicle_next_inspection(tables).select("vehicle_id", "next_inspection_date")
    return ids.join(known, "vehicle_id", "left")


def _bonus_window(as_of):
    """The calendar month before ``as_of``'s month, as a half-open date range."""
    as_of = as_of or DEFAULT_AS_OF
    hi = F.trunc(F.lit(as_of).cast("date"), "month")
    return F.add_months(hi, -1), hi


def bonus_per_inspector(tables, as_of=None) -> DataFrame:
    """inspector_id and bonus = 10 x fines in the month before ``as_of``."""
    lo, hi = _bonus_window(as_of)
    # The window is applied to the raw feed so the date range reaches the scan.
    raw = tables.ticket_checks.where(
        (F.col("check_date") >= lo) & (F.col("check_date") < hi) & F.col("inspector_id").isNotNull()
    )
    checks = good_checks(tables.with_table("ticket_checks", raw))
    return checks.groupBy("inspector_id").agg(
        (F.sum("number_of_fines") * 10).cast("decimal(19,4)").alias("bonus")
    )


def inspector_bonus(tables, as_of=None, ids: DataFrame | None = None) -> DataFrame:
    """Bonus of each inspector id (by default every id named by a check)."""
    if ids is None:
        ids = tables.ticket_checks.select("inspector_id")
    ids = ids.select("inspector_id").where(F.col("inspector_id").isNotNull()).distinct()
    return ids.join(bonus_per_inspector(tables, as_of), "inspector_id", "left").select(
        "inspector_id", F.coalesce(F.col("bonus"), F.lit(0).cast("decimal(19,4)")).alias("bonus")
    )


def employee_salary_with_bonus(tables, as_of=None) -> DataFrame:
    """Salary, last month's inspector bonus, gross and net pay of every employee."""
    bonus = bonus_per_inspector(tables, as_of).withColumnRenamed("inspector_id", "employee_id")
    emp = tables.employees.select("employee_id", "salary").join(bonus, "employee_id", "left")
    bonus_col = F.coalesce(F.col("bonus"), F.lit(0).cast("decimal(19,4)")).cast("decimal(19,4)")
    gross = (F.col("salary") + bonus_col).cast("decimal(20,4)")
    return emp.select(
        "employee_id",
        F.col("salary").alias("standard_salary"),
        bonus_col.alias("bonus"),
        gross.alias("gross_total_salary"),
        (gross * F.lit(0.8).cast("decimal(1,1)")).cast("decimal(25,5)").alias("net_total_salary"),
    )


STANDING_REPORTS = {
    "broken_vehicles": lambda t, as_of: broken_vehicles(t),
    "inspector_fines_by_year": lambda t, as_of: inspector_fines_by_year(t),
    "salary_stats_by_worker_type": lambda t, as_of: salary_stats_by_worker_type(t),
    "ticket_sales_summary": lambda t, as_of: ticket_sales_summary(t),
    "line_fines_summary": lambda t, as_of: line_fines_summary(t),
    "fines_summary_by_month": lambda t, as_of: fines_summary_by_month(t),
    "vehicle_next_inspection": lambda t, as_of: vehicle_next_inspection(t),
    "employee_salary_with_bonus": lambda t, as_of: employee_salary_with_bonus(t, as_of),
}


# Reference SQL (DuckDB) stating what the reports above return.
BROKEN_VEHICLES_SQL = """
SELECT failure_id, vehicle_id, mechanic_id, report_date, repair_date, description
FROM vehicle_failures
WHERE repair_date IS NULL
"""

LINE_FINES_SUMMARY_SQL = "WITH" + GOOD_CHECKS_SQL + """
SELECT l.line_id, l.line_name, CAST(COALESCE(SUM(g.number_of_fines), 0) AS BIGINT) AS number_of_fines
FROM transit_lines AS l LEFT JOIN good_checks AS g ON g.line_id = l.line_id
GROUP BY l.line_id, l.line_name
"""

FINES_SUMMARY_BY_MONTH_SQL = "WITH" + GOOD_CHECKS_SQL + """
SELECT CAST(month(check_date) AS INTEGER) AS month, CAST(SUM(number_of_fines) AS BIGINT) AS number_of_fines
FROM good_checks
GROUP BY 1
"""

SALARY_STATS_BY_WORKER_TYPE_SQL = """
WITH roles AS (
    SELECT 'Mechanics' AS worker_type, salary FROM employees WHERE mechanic_specialization IS NOT NULL
    UNION ALL SELECT 'Inspectors', salary FROM employees WHERE inspector_languages IS NOT NULL
    UNION ALL SELECT 'Drivers', salary FROM employees WHERE driver_license IS NOT NULL
), kinds AS (
    SELECT * FROM (VALUES ('Mechanics'), ('Inspectors'), ('Drivers')) AS k(worker_type)
), stats AS (
    SELECT worker_type, COUNT(*) AS n, SUM(CAST(salary * 10000 AS HUGEINT)) AS units,
           MIN(salary) AS min_salary, MAX(salary) AS max_salary, SUM(salary) AS total_salary
    FROM roles GROUP BY worker_type
)
SELECT k.worker_type,
       CAST(CAST((s.units * 2 + s.n * 100) // (s.n * 200) AS DECIMAL(21, 0)) * 0.01 AS DECIMAL(19, 2)) AS avg_salary,
       CAST(s.min_salary AS DECIMAL(19, 4)) AS min_salary,
       CAST(s.max_salary AS DECIMAL(19, 4)) AS max_salary,
       CAST(s.total_salary AS DECIMAL(29, 4)) AS total_salary
FROM kinds AS k LEFT JOIN stats AS s ON s.worker_type = k.worker_type
"""

TICKET_SALES_SUMMARY_SQL = "WITH" + GOOD_SALES_SQL + """,
years AS (SELECT DISTINCT year(sale_date) AS y FROM good_sales),
months AS (SELECT DISTINCT month(sale_date) AS m FROM good_sales),
sold AS (
    SELECT ticket_id, year(sale_date) AS y, month(sale_date) AS m, SUM(quantity) AS q
    FROM good_sales GROUP BY 1, 2, 3
)
SELECT t.ticket_id, CAST(y.y AS INTEGER) AS year, CAST(m.m AS INTEGER) AS month,
       CAST(COALESCE(s.q, 0) AS BIGINT) AS amount_sold,
       CAST(COALESCE(s.q, 0) * t.price AS DECIMAL(29, 4)) AS total_earnings
FROM tickets AS t CROSS JOIN years AS y CROSS JOIN months AS m
LEFT JOIN sold AS s ON s.ticket_id = t.ticket_id AND s.y = y.y AND s.m = m.m
"""

INSPECTOR_FINES_BY_YEAR_SQL = "WITH" + GOOD_CHECKS_SQL + """,
years AS (SELECT DISTINCT year(check_date) AS y FROM good_checks),
fined AS (
    SELECT inspector_id, year(check_date) AS y, SUM(number_of_fines) AS s
    FROM good_checks WHERE inspector_id IS NOT NULL GROUP BY 1, 2
)
SELECT e.employee_id AS inspector_id, CAST(y.y AS INTEGER) AS year, CAST(COALESCE(f.s, 0) AS BIGINT) AS total_fines
FROM employees AS e CROSS JOIN years AS y
LEFT JOIN fined AS f ON f.inspector_id = e.employee_id AND f.y = y.y
WHERE e.inspector_languages IS NOT NULL
"""

# Bonus month for the default as_of date (2025-12-31): November 2025.
_BONUS_MONTH_SQL = """,
bonus AS (
    SELECT inspector_id, 10 * SUM(number_of_fines) AS b
    FROM good_checks
    WHERE inspector_id IS NOT NULL AND check_date >= DATE '2025-11-01' AND check_date < DATE '2025-12-01'
    GROUP BY 1
)"""

INSPECTOR_BONUS_SQL = "WITH" + GOOD_CHECKS_SQL + _BONUS_MONTH_SQL + """
SELECT i.inspector_id, CAST(COALESCE(b.b, 0) AS DECIMAL(19, 4)) AS bonus
FROM (SELECT DISTINCT inspector_id FROM ticket_checks WHERE inspector_id IS NOT NULL) AS i
LEFT JOIN bonus AS b ON b.inspector_id = i.inspector_id
"""

EMPLOYEE_SALARY_WITH_BONUS_SQL = "WITH" + GOOD_CHECKS_SQL + _BONUS_MONTH_SQL + """
SELECT e.employee_id, e.salary AS standard_salary,
       CAST(COALESCE(b.b, 0) AS DECIMAL(19, 4)) AS bonus,
       CAST(e.salary + COALESCE(b.b, 0) AS DECIMAL(20, 4)) AS gross_total_salary,
       CAST((e.salary + COALESCE(b.b, 0)) * 0.8 AS DECIMAL(25, 5)) AS net_total_salary
FROM employees AS e LEFT JOIN bonus AS b ON b.inspector_id = e.employee_id
"""

VEHICLE_NEXT_INSPECTION_SQL = """
WITH m AS (
    SELECT v.vehicle_id, v.last_inspection_date,
           2 * CAST(trunc((year(v.last_inspection_date) - year(v.production_date)) / 5.0) AS INTEGER)
           + (SELECT COUNT(*) FROM vehicle_failures AS f WHERE f.vehicle_id = v.vehicle_id) AS months
    FROM vehicles AS v
)
SELECT vehicle_id, last_inspection_date,
       CAST(CAST(last_inspection_date + INTERVAL 60 MONTH AS DATE) - to_months(CAST(months AS INTEGER)) AS DATE)
           AS next_inspection_date
FROM m
"""

NEXT_INSPECTION_DATE_SQL = "WITH due AS (" + VEHICLE_NEXT_INSPECTION_SQL + """)
SELECT i.vehicle_id, d.next_inspection_date
FROM (SELECT DISTINCT vehicle_id FROM vehicle_failures) AS i LEFT JOIN due AS d ON d.vehicle_id = i.vehicle_id
"""
