"""Closing each day: its new sales and fare checks go into lasting monthly tables."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import month_start, utc_date
from tramlytics.plans.cleaning import GOOD_CHECKS_SQL, GOOD_SALES_SQL, RECEIVED_DATE_SQL, good_checks, one_per_key, priced_sales, valid_sale_rows
from tramlytics.sources.months import Kind, MonthlyTables
from tramlytics.sources.schemas import SCHEMAS

CLOSED = {
    "ticket_sales": Kind(SCHEMAS["ticket_sales"], "sale_id", "sale_date"),
    "ticket_checks": Kind(SCHEMAS["ticket_checks"], "check_id", "check_date"),
}
FIGURES = "load_date date, month date, new_sales bigint, new_checks bigint"


def _midnight(day: dt.date):
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def close(book: MonthlyTables, tables, load_date: dt.date, after: dt.date | None = None) -> DataFrame:
    """Load what arrived on ``load_date`` (without ``after``: up to it), and restate the months that gained rows.

    Sales arrive when they are recorded (UTC), or else in the first load; checks on
    their own date. Rows stored before are passed over, so a load may be repeated.
    """
    sales, checks = tables.ticket_sales, tables.ticket_checks
    early = F.col("recorded_at") < _midnight(load_date + dt.timedelta(days=1))
    if after is None:
        sales, checks = sales.where(early | F.col("recorded_at").isNull()), checks.where(F.col("check_date") <= load_date)
    else:
        sales = sales.where(early & (F.col("recorded_at") >= _midnight(after + dt.timedelta(days=1))))
        checks = checks.where((F.col("check_date") > after) & (F.col("check_date") <= load_date))
    arrived = tables.with_table("ticket_sales", sales).with_table("ticket_checks", checks)
    sales = one_per_key(valid_sale_rows(arrived), "sale_id", "batch_id")
    gains = book.load({"ticket_sales": sales, "ticket_checks": good_checks(arrived)})

    sold, checked = gains["ticket_sales"], gains["ticket_checks"]
    months = sorted({*sold, *checked})
    figures = book.spark.createDataFrame([(load_date, m, sold.get(m, 0), checked.get(m, 0)) for m in months], FIGURES)
    revenue = priced_sales(book.read("ticket_sales", months).withColumn("month", month_start("sale_date")), tables, ["month"])
    fines = book.read("ticket_checks", months).groupBy(month_start("check_date").alias("month")).agg(F.sum("number_of_fines").alias("fines"))
    return figures.join(revenue.select("month", "revenue"), "month", "left").join(fines, "month", "left").select(
        "load_date", "month", "new_sales", "new_checks",
        F.coalesce("revenue", F.lit(0)).cast("decimal(29,4)").alias("revenue"),
        F.coalesce("fines", F.lit(0)).cast("bigint").alias("fines"),
    )


def close_days(book: MonthlyTables, tables, first_day: dt.date) -> DataFrame:
    """One load of all that arrived before ``first_day``, then one for each later day with arrivals."""
    arrivals = tables.ticket_sales.where(F.col("recorded_at") >= _midnight(first_day)).select(utc_date("recorded_at").alias("day"))
    arrivals = arrivals.union(tables.ticket_checks.where(F.col("check_date") >= first_day).select("check_date"))
    days = sorted(r["day"] for r in arrivals.distinct().collect())
    before = first_day - dt.timedelta(days=1)
    reports = [close(book, tables, before)]
    reports += [close(book, tables, day, day - dt.timedelta(days=1)) for day in days]
    return reduce(DataFrame.unionAll, reports)


# Reference SQL (DuckDB): each month's figures as of each load that added to it.
DAILY_CLOSE_SQL = f"""
WITH {GOOD_SALES_SQL.strip()},
{GOOD_CHECKS_SQL.strip()},
added AS (
    SELECT {RECEIVED_DATE_SQL} AS arrived, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           1 AS sale, 0 AS fare_check, quantity * price AS revenue, 0 AS fines
    FROM good_sales JOIN tickets USING (ticket_id)
    UNION ALL
    SELECT check_date, CAST(date_trunc('month', check_date) AS DATE), 0, 1, 0, number_of_fines
    FROM good_checks WHERE number_of_fines >= 0
),
loads AS (
    SELECT greatest(COALESCE(arrived, DATE '2025-12-24'), DATE '2025-12-24') AS load_date, month,
           SUM(sale) AS new_sales, SUM(fare_check) AS new_checks, SUM(revenue) AS revenue, SUM(fines) AS fines
    FROM added GROUP BY ALL
)
SELECT load_date, month, CAST(new_sales AS BIGINT) AS new_sales, CAST(new_checks AS BIGINT) AS new_checks,
       CAST(SUM(revenue) OVER so_far AS DECIMAL(29, 4)) AS revenue, CAST(SUM(fines) OVER so_far AS BIGINT) AS fines
FROM loads WINDOW so_far AS (PARTITION BY month ORDER BY load_date)
"""
