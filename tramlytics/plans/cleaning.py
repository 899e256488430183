"""Cleaned views of the two replayed feeds.

The sales and inspection feeds deliver some rows more than once (identical
copies sharing the id). Every sales or inspection report works on one row per
id, with rows that break a rule set aside under a reason. These plans are
shared so that all reports agree on what a valid sale or check is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import utc_date
from tramlytics.plans.roles import inspector_ids

SALE_COLUMNS = ["sale_id", "batch_id", "ticket_id", "quantity", "line_id", "sale_date", "recorded_at"]
CHECK_COLUMNS = ["check_id", "inspector_id", "line_id", "check_date", "number_of_fines"]
ROWS_PER_TASK = 250_000
# Rows dealt to more tasks than this (spark.shuffle.sort.bypassMergeThreshold) are not written
# straight to files: each task that reads the input first sorts its whole part of it in memory.
MOST_TASKS = 200


def deal_out(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with those of a ``key`` in one task, which holds about ``ROWS_PER_TASK`` rows.

    Where that would take over ``MOST_TASKS`` tasks, each holds more rows instead.

    Grouping by the key, or by it and others, then needs no further shuffle. Where
    groups are small, grouping first would only hold whole input files in memory.
    """
    return rows.repartition(min(rows.count() // ROWS_PER_TASK + 1, MOST_TASKS), key)


def one_per_key(rows: DataFrame, key: str, together: str | None = None) -> DataFrame:
    """One row per ``key``.

    Copies are found next to each other in sorted rows, which take about a third of the
    memory that a hash table of them does and can spill.

    ``together`` names a column that copies share: rows equal in it stay in one
    task, where they take less room when written and can be grouped.
    """
    copies = Window.partitionBy(*([key, together] if together else [key])).orderBy(key)
    numbered = deal_out(rows, together or key).withColumn("_copy", F.row_number().over(copies))
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def distinct_sales(tables) -> DataFrame:
    """One row per sale_id (replays are identical copies)."""
    return one_per_key(tables.ticket_sales, "sale_id")


def with_sale_date_default(sales: DataFrame) -> DataFrame:
    """A missing sale_date takes the UTC date the sale was received."""
    return sales.withColumn("sale_date", F.coalesce(F.col("sale_date"), utc_date("recorded_at")))


def _flag_known(df: DataFrame, parent: DataFrame, key: str, parent_key: str, flag: str) -> DataFrame:
    known = parent.select(F.col(parent_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(known, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def sales_with_reason(tables, distinct=False) -> DataFrame:
    """Distinct sales after the date default, with the first rule each breaks.

    ``distinct`` says that the sales hold no replays.

    ``reason`` is null for a good sale, else 'bad_quantity', 'unknown_ticket'
    or 'unknown_line', in that order of precedence.
    """
    sales = with_sale_date_default(tables.ticket_sales if distinct else distinct_sales(tables))
    sales = _flag_known(sales, tables.tickets, "ticket_id", "ticket_id", "_ticket_ok")
    sales = _flag_known(sales, tables.transit_lines, "line_id", "line_id", "_line_ok")
    reason = (
        F.when(F.col("quantity") <= 0, "bad_quantity")
        .when(~F.col("_ticket_ok"), "unknown_ticket")
        .when(~F.col("_line_ok"), "unknown_line")
    )
    return sales.select(*SALE_COLUMNS, reason.alias("reason"))


def valid_sale_rows(tables) -> DataFrame:
    """Feed rows of valid sales, replays still included, with the sale_date default.

    Replays are identical copies, so any property of the set of valid sales
    that ignores multiplicity (which years or lines occur) can be read from
    these rows without the shuffle that removing replays takes.
    """
    sales = with_sale_date_default(tables.ticket_sales.where(F.col("quantity") > 0))
    sales = sales.join(tables.tickets.select("ticket_id"), "ticket_id", "left_semi")
    sales = sales.join(tables.transit_lines.select("line_id"), "line_id", "left_semi")
    return sales.select(*SALE_COLUMNS)


def good_sales(tables) -> DataFrame:
    """Valid sales, one per sale_id, with the sale_date default applied.

    Invalid rows are dropped before replays are removed, so the shuffle on
    sale_id carries only rows that count.
    """
    return one_per_key(valid_sale_rows(tables), "sale_id")


def priced_sales(sales: DataFrame, tables, keys) -> DataFrame:
    """Quantity and exact revenue per ``keys`` at each ticket's current price.

    Sales are summed per (keys, ticket) before the price lookup, so the join
    with tickets sees one row per group and ticket rather than one per sale.
    """
    per_ticket = sales.groupBy(*keys, "ticket_id").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("quantity").alias("_qty")
    )
    priced = per_ticket.join(tables.tickets.select("ticket_id", "price"), "ticket_id")
    return priced.groupBy(*keys).agg(
        F.sum("_sales").alias("sales"),
        F.sum("_qty").cast("bigint").alias("quantity"),
        F.sum(F.col("price") * F.col("_qty")).cast("decimal(29,4)").alias("revenue"),
    )


def distinct_checks(tables) -> DataFrame:
    """One row per check_id (replays are identical copies)."""
    return one_per_key(tables.ticket_checks, "check_id")


def checks_with_reason(tables, distinct=False) -> DataFrame:
    """Distinct checks with the first rule each breaks.

    ``distinct`` says that the checks hold no replays.

    ``reason`` is null for a good check, else 'unknown_line',
    'unknown_inspector' (an id that is no inspector) or 'bad_fines'.
    A null inspector means the inspector has left and is good.
    """
    checks = tables.ticket_checks if distinct else distinct_checks(tables)
    checks = _flag_known(checks, tables.transit_lines, "line_id", "line_id", "_line_ok")
    checks = _flag_known(checks, inspector_ids(tables), "inspector_id", "employee_id", "_insp_ok")
    reason = (
        F.when(~F.col("_line_ok"), "unknown_line")
        .when(F.col("inspector_id").isNotNull() & ~F.col("_insp_ok"), "unknown_inspector")
        .when(F.col("number_of_fines") < 0, "bad_fines")
    )
    return checks.select(*CHECK_COLUMNS, reason.alias("reason"))


def valid_check_rows(tables) -> DataFrame:
    """Feed rows of valid checks, replays still included (see ``valid_sale_rows``)."""
    checks = tables.ticket_checks.where(F.col("number_of_fines") >= 0)
    checks = checks.join(tables.transit_lines.select("line_id"), "line_id", "left_semi")
    insp = inspector_ids(tables).select(F.col("employee_id").alias("inspector_id"), F.lit(True).alias("_insp"))
    checks = checks.join(insp, "inspector_id", "left").where(
        F.col("inspector_id").isNull() | F.col("_insp")
    )
    return checks.select(*CHECK_COLUMNS)


def good_checks(tables) -> DataFrame:
    """Valid checks, one per check_id; only valid rows are shuffled to remove replays."""
    return one_per_key(valid_check_rows(tables), "check_id")


# Reference SQL (DuckDB, raw tables as views under their own names) for the
# valid sales and checks above; report SQL builds on these common parts.
GOOD_SALES_SQL = """
good_sales AS (
    SELECT sale_id, batch_id, ticket_id, quantity, line_id,
           COALESCE(sale_date,
                    DATE '1970-01-01' + CAST(floor(epoch_us(recorded_at) / 86400000000) AS INTEGER)) AS sale_date,
           recorded_at
    FROM (SELECT DISTINCT * FROM ticket_sales) AS s
    WHERE quantity > 0
      AND ticket_id IN (SELECT ticket_id FROM tickets)
      AND line_id IN (SELECT line_id FROM transit_lines)
)"""

GOOD_CHECKS_SQL = """
good_checks AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM ticket_checks) AS c
    WHERE line_id IN (SELECT line_id FROM transit_lines)
      AND (inspector_id IS NULL
           OR inspector_id IN (SELECT employee_id FROM employees WHERE inspector_languages IS NOT NULL))
)"""

# Receipt date of a sale: the UTC calendar date of recorded_at.
RECEIVED_DATE_SQL = "DATE '1970-01-01' + CAST(floor(epoch_us(recorded_at) / 86400000000) AS INTEGER)"

CLEAN_TICKET_SALES_SQL = """
SELECT sale_id, batch_id, ticket_id, quantity, line_id, COALESCE(sale_date, """ + RECEIVED_DATE_SQL + """) AS sale_date,
       recorded_at,
       CASE WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN ticket_id NOT IN (SELECT ticket_id FROM tickets) THEN 'unknown_ticket'
            WHEN line_id NOT IN (SELECT line_id FROM transit_lines) THEN 'unknown_line'
       END AS reason
FROM (SELECT DISTINCT * FROM ticket_sales) AS s
"""

CLEAN_TICKET_CHECKS_SQL = """
SELECT check_id, inspector_id, line_id, check_date, number_of_fines,
       CASE WHEN line_id NOT IN (SELECT line_id FROM transit_lines) THEN 'unknown_line'
            WHEN inspector_id IS NOT NULL AND inspector_id NOT IN (
                SELECT employee_id FROM employees WHERE inspector_languages IS NOT NULL) THEN 'unknown_inspector'
            WHEN number_of_fines < 0 THEN 'bad_fines'
       END AS reason
FROM (SELECT DISTINCT * FROM ticket_checks) AS c
"""
