"""Fare-inspection analytics and inspector pay.

Payroll months run from the month after the earliest check to the month after
the latest. The month list is derived from the data's two extreme dates and
expanded per person with ``sequence``, so grids of person x month are plain
projections with no join between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import month_start
from tramlytics.operators.reports import DEFAULT_AS_OF
from tramlytics.plans.cleaning import GOOD_CHECKS_SQL, good_checks, valid_check_rows
from tramlytics.plans.roles import inspector_ids

def _zero():
    return F.lit(0).cast("decimal(19,4)")


def fines_by_line_month(tables) -> DataFrame:
    """Inspections and fines per line and calendar month."""
    c = good_checks(tables)
    return c.groupBy(
        "line_id", F.year("check_date").cast("int").alias("year"), F.month("check_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("checks"), F.sum("number_of_fines").cast("bigint").alias("fines"))


def inspector_activity_by_month(tables) -> DataFrame:
    """Inspections, fines and fines per inspection of each inspector per month."""
    c = good_checks(tables).where(F.col("inspector_id").isNotNull())
    g = c.groupBy(
        "inspector_id", F.year("check_date").cast("int").alias("year"), F.month("check_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("checks"), F.sum("number_of_fines").cast("bigint").alias("fines"))
    return g.withColumn("avg_fines", (F.col("fines") / F.col("checks")).cast("double"))


def payroll_months(tables):
    """(first, last) payroll month starts, or None without checks."""
    span = valid_check_rows(tables).agg(F.min("check_date").alias("lo"), F.max("check_date").alias("hi")).collect()[0]
    if span["lo"] is None:
        return None
    return (
        F.add_months(F.trunc(F.lit(span["lo"]), "month"), 1),
        F.add_months(F.trunc(F.lit(span["hi"]), "month"), 1),
    )


def _monthly_bonus(tables) -> DataFrame:
    """Bonus per inspector and pay month: 10 x fines of the month before."""
    c = good_checks(tables).where(F.col("inspector_id").isNotNull())
    return c.groupBy("inspector_id", F.add_months(month_start("check_date"), 1).alias("pay_month")).agg(
        (F.sum("number_of_fines") * 10).cast("decimal(19,4)").alias("bonus")
    )


def _with_pay_months(people: DataFrame, months) -> DataFrame:
    lo, hi = months
    return people.select("*", F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("pay_month"))


def inspector_bonus_history(tables) -> DataFrame:
    """Bonus of every inspector for every payroll month in the data's span."""
    months = payroll_months(tables)
    people = inspector_ids(tables).select(F.col("employee_id").alias("inspector_id"))
    if months is None:
        return people.select("inspector_id", F.lit(None).cast("date").alias("pay_month"), _zero().alias("bonus")).where(F.lit(False))
    grid = _with_pay_months(people, months)
    out = grid.join(_monthly_bonus(tables), ["inspector_id", "pay_month"], "left")
    return out.select("inspector_id", "pay_month", F.coalesce(F.col("bonus"), _zero()).alias("bonus"))


def payroll_by_month(tables) -> DataFrame:
    """Gross and net pay of every employee for every payroll month."""
    months = payroll_months(tables)
    people = tables.employees.select("employee_id", "salary")
    bonus = _monthly_bonus(tables).withColumnRenamed("inspector_id", "employee_id")
    bonus = bonus.join(inspector_ids(tables), "employee_id", "left_semi")
    if months is None:
        grid = people.select("*", F.lit(None).cast("date").alias("pay_month")).where(F.lit(False))
    else:
        grid = _with_pay_months(people, months)
    out = grid.join(bonus, ["employee_id", "pay_month"], "left")
    b = F.coalesce(F.col("bonus"), _zero()).cast("decimal(19,4)")
    gross = (F.col("salary") + b).cast("decimal(20,4)")
    return out.select(
        "employee_id",
        "pay_month",
        "salary",
        b.alias("bonus"),
        gross.alias("gross"),
        (gross * F.lit(0.8).cast("decimal(1,1)")).cast("decimal(25,5)").alias("net"),
    )


def fine_anomaly_days(tables, sigmas=3.0) -> DataFrame:
    """Line days whose fines exceed the line's daily mean by ``sigmas`` std devs."""
    daily = good_checks(tables).groupBy("line_id", "check_date").agg(
        F.sum("number_of_fines").cast("bigint").alias("fines")
    )
    stats = daily.groupBy("line_id").agg(
        F.avg("fines").alias("line_mean"), F.stddev_pop("fines").alias("line_stddev")
    )
    out = daily.join(stats, "line_id")
    return out.where(F.col("fines") > F.col("line_mean") + F.lit(sigmas) * F.col("line_stddev")).select(
        "line_id", "check_date", "fines", F.col("line_mean").cast("double"), F.col("line_stddev").cast("double")
    )


def inspector_line_coverage(tables, as_of=None) -> DataFrame:
    """Checks, distinct inspectors and fines per line in the twelve months before ``as_of``."""
    hi = F.lit(as_of or DEFAULT_AS_OF).cast("date")
    lo = F.add_months(hi, -12)
    recent = tables.ticket_checks.where((F.col("check_date") >= lo) & (F.col("check_date") < hi))
    c = good_checks(tables.with_table("ticket_checks", recent))
    per_line = c.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.countDistinct("inspector_id").alias("inspectors"),
        F.sum("number_of_fines").alias("fines"),
    )
    out = tables.transit_lines.join(per_line, "line_id", "left")
    return out.select(
        "line_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("checks", "inspectors", "fines")]
    )


# Reference SQL (DuckDB) stating what fines_by_line_month returns.
FINES_BY_LINE_MONTH_SQL = "WITH" + GOOD_CHECKS_SQL + """
SELECT line_id, CAST(year(check_date) AS INTEGER) AS year, CAST(month(check_date) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS checks, CAST(SUM(number_of_fines) AS BIGINT) AS fines
FROM good_checks
GROUP BY 1, 2, 3
"""

INSPECTOR_ACTIVITY_BY_MONTH_SQL = "WITH" + GOOD_CHECKS_SQL + """
SELECT inspector_id, CAST(year(check_date) AS INTEGER) AS year, CAST(month(check_date) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS checks, CAST(SUM(number_of_fines) AS BIGINT) AS fines,
       CAST(SUM(number_of_fines) AS DOUBLE) / COUNT(*) AS avg_fines
FROM good_checks
WHERE inspector_id IS NOT NULL
GROUP BY 1, 2, 3
"""

# Payroll months run from the month after the first check to the month after
# the last; each month's bonus counts the fines of the month before it.
_PAY_MONTHS_SQL = """,
span AS (
    SELECT CAST(date_trunc('month', MIN(check_date)) AS DATE) AS lo, CAST(date_trunc('month', MAX(check_date)) AS DATE) AS hi
    FROM good_checks
),
months AS (
    SELECT CAST(unnest(generate_series(lo + INTERVAL 1 MONTH, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS pay_month
    FROM span
),
fined AS (
    SELECT inspector_id, CAST(date_trunc('month', check_date) AS DATE) AS check_month, SUM(number_of_fines) AS f
    FROM good_checks WHERE inspector_id IS NOT NULL GROUP BY 1, 2
)"""

INSPECTOR_BONUS_HISTORY_SQL = "WITH" + GOOD_CHECKS_SQL + _PAY_MONTHS_SQL + """
SELECT e.employee_id AS inspector_id, m.pay_month, CAST(10 * COALESCE(x.f, 0) AS DECIMAL(19, 4)) AS bonus
FROM employees AS e CROSS JOIN months AS m
LEFT JOIN fined AS x ON x.inspector_id = e.employee_id AND x.check_month = CAST(m.pay_month - INTERVAL 1 MONTH AS DATE)
WHERE e.inspector_languages IS NOT NULL
"""

PAYROLL_BY_MONTH_SQL = "WITH" + GOOD_CHECKS_SQL + _PAY_MONTHS_SQL + """
SELECT e.employee_id, m.pay_month, e.salary, CAST(10 * COALESCE(x.f, 0) AS DECIMAL(19, 4)) AS bonus,
       CAST(e.salary + 10 * COALESCE(x.f, 0) AS DECIMAL(20, 4)) AS gross,
       CAST((e.salary + 10 * COALESCE(x.f, 0)) * 0.8 AS DECIMAL(25, 5)) AS net
FROM employees AS e CROSS JOIN months AS m
LEFT JOIN fined AS x ON x.inspector_id = e.employee_id AND x.check_month = CAST(m.pay_month - INTERVAL 1 MONTH AS DATE)
"""

# Window for the default as_of (2025-12-31): twelve months before it.
INSPECTOR_LINE_COVERAGE_SQL = "WITH" + GOOD_CHECKS_SQL + """,
recent AS (
    SELECT line_id, COUNT(*) AS c, COUNT(DISTINCT inspector_id) AS i, SUM(number_of_fines) AS f
    FROM good_checks WHERE check_date >= DATE '2024-12-31' AND check_date < DATE '2025-12-31'
    GROUP BY 1
)
SELECT l.line_id, CAST(COALESCE(r.c, 0) AS BIGINT) AS checks, CAST(COALESCE(r.i, 0) AS BIGINT) AS inspectors,
       CAST(COALESCE(r.f, 0) AS BIGINT) AS fines
FROM transit_lines AS l LEFT JOIN recent AS r ON r.line_id = l.line_id
"""

FINE_ANOMALY_DAYS_SQL = "WITH" + GOOD_CHECKS_SQL + """,
daily AS (SELECT line_id, check_date, SUM(number_of_fines) AS fines FROM good_checks GROUP BY 1, 2),
level AS (SELECT line_id, AVG(fines) AS m, stddev_pop(fines) AS s FROM daily GROUP BY 1)
SELECT d.line_id, d.check_date, CAST(d.fines AS BIGINT) AS fines, CAST(v.m AS DOUBLE) AS line_mean,
       CAST(v.s AS DOUBLE) AS line_stddev
FROM daily AS d JOIN level AS v ON v.line_id = d.line_id
WHERE d.fines > v.m + 3 * v.s
"""
