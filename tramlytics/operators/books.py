"""Lasting books of sales and staff, where each change builds on the ones before.

A change writes several tables (say sales and stock) and then one marker that
makes all of them visible together. If it fails before that, readers and later
changes still see the state before it, whole. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramlytics.operators.onboarding import onboard_employees
from tramlytics.operators.reports import salary_stats_by_worker_type
from tramlytics.operators.stock import apply_sale_batches
from tramlytics.plans.cleaning import one_per_key
from tramlytics.sources.schemas import SCHEMAS
from tramlytics.sources.store import checkpoint_folder, keep
from tramlytics.sources.tables import Tables
from tramlytics.streaming.state import EpochLog

OUTCOME_SCHEMA = "batch_id bigint, ticket_id bigint, requested bigint, available bigint, status string"
HIRING_SCHEMA = "seq bigint, hiring int, status string, new_id bigint"


class Book:
    """Tables under ``folder`` that change together."""

    def __init__(self, spark: SparkSession, folder: str):
        checkpoint_folder(spark)
        self.spark = spark
        self.log = EpochLog(spark, folder)

    def _change(self, snapshots: dict, logs: dict) -> int:
        last = self.log.last_epoch()
        number = 0 if last is None else last + 1
        self.log.commit(number, snapshots, logs)
        return number


class SalesBook(Book):
    """Sales accepted so far and the stock that they left, starting from ``tables``' tickets."""

    def __init__(self, spark: SparkSession, folder: str, tables: Tables):
        super().__init__(spark, folder)
        self.tables = tables

    def tickets(self) -> DataFrame:
        """The tickets table with the stock left now."""
        left = self.log.snapshot("tickets", SCHEMAS["tickets"])
        return self.tables.tickets if left is None else left

    def sales(self) -> DataFrame:
        return self.log.log("ticket_sales", SCHEMAS["ticket_sales"])

    def add(self, sales: DataFrame) -> DataFrame:
        """Apply an upload of sales, batch by batch, and return its verdicts.

        Sales stored before are passed over, so an upload may be repeated.
        """
        stored = self.sales().select("sale_id").join(sales.select("sale_id"), "sale_id", "left_semi")
        new = keep(one_per_key(sales, "sale_id").join(stored, "sale_id", "left_anti").select(*SCHEMAS["ticket_sales"].names))
        tables = self.tables.with_table("ticket_sales", new).with_table("tickets", self.tickets())
        outcome, tickets, accepted = apply_sale_batches(tables, distinct=True)
        number = self._change({"tickets": tickets}, {"ticket_sales": accepted, "outcome": outcome})
        return self.log.part(number, "log", "outcome", OUTCOME_SCHEMA)

    def position(self) -> DataFrame:
        """ticket_id, tickets sold so far, what they earned, and the stock left."""
        sold = self.sales().groupBy("ticket_id").agg(F.sum("quantity").alias("sold"))
        return self.tickets().join(sold, "ticket_id", "left").select(
            "ticket_id",
            F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
            (F.coalesce("sold", F.lit(0)) * F.col("price")).cast("decimal(29,4)").alias("earnings"),
            F.col("total_number").cast("bigint").alias("stock"),
        )


class StaffBook(Book):
    """Employees now in service. Ids of removed employees are never given out again."""

    def employees(self) -> DataFrame:
        staff = self.log.snapshot("employees", SCHEMAS["employees"])
        return self.spark.createDataFrame([], SCHEMAS["employees"]) if staff is None else staff

    def _hirings(self) -> DataFrame:
        return self.log.log("hirings", HIRING_SCHEMA)

    def hire(self, requests: DataFrame) -> DataFrame:
        """Hire by ``operators.onboarding``; returns seq, hiring (1, 2, ...), status and new_id."""
        last, highest = self._hirings().agg(F.max("hiring"), F.max("new_id")).first()
        employees, outcome = onboard_employees(requests, self.employees(), 0 if highest is None else highest + 1)
        outcome = outcome.select("seq", F.lit((last or 0) + 1).alias("hiring"), "status", "new_id")
        number = self._change({"employees": employees}, {"hirings": outcome})
        return self.log.part(number, "log", "hirings", HIRING_SCHEMA)

    def remove(self, ids: DataFrame) -> DataFrame:
        """Remove the employees in ``ids`` (employee_id) with their roles; returns those that were in service."""
        gone = self.employees().join(ids, "employee_id", "left_semi").select("employee_id")
        number = self._change({"employees": self.employees().join(ids, "employee_id", "left_anti")}, {"removals": gone})
        return self.log.part(number, "log", "removals", "employee_id bigint")

    def history(self) -> DataFrame:
        """Every hiring request so far, and whether its employee was removed since."""
        removed = self.log.log("removals", "employee_id bigint").select(F.col("employee_id").alias("new_id"), F.lit(True).alias("removed"))
        return self._hirings().join(removed, "new_id", "left").select(
            "seq", "hiring", "status", "new_id", F.coalesce("removed", F.lit(False)).alias("removed")
        )

    def salaries(self) -> DataFrame:
        """Salary statistics per role of the employees in service."""
        return salary_stats_by_worker_type(Tables.from_rows(self.spark, {}).with_table("employees", self.employees()))
