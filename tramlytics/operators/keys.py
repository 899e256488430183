"""Store keys and column defaults for incoming sale rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import utc_date
from tramlytics.plans.cleaning import distinct_sales
from tramlytics.plans.ordering import consecutive_index


def assign_ids(tables, next_id=0):
    """Give each distinct sale a store key, consecutive from ``next_id``.

    Keys follow (batch_id, sale_id) order and never depend on partitioning.
    Returns (keys, next free id for the following load).
    """
    sales = distinct_sales(tables).select("sale_id", "batch_id")
    keyed = consecutive_index(sales, ["batch_id", "sale_id"], start=next_id, name="store_id")
    keyed = keyed.select("sale_id", "store_id")
    total = sales.count()
    return keyed, next_id + total


def apply_defaults(tables) -> DataFrame:
    """A sale with no sale_date gets the UTC date it was received."""
    s = distinct_sales(tables)
    return s.select(
        "sale_id",
        F.coalesce(F.col("sale_date"), utc_date("recorded_at")).alias("sale_date"),
        F.col("sale_date").isNull().alias("defaulted"),
    )


# Reference SQL (DuckDB) for the two jobs above with their default parameters.
ASSIGN_IDS_SQL = """
SELECT sale_id, CAST(ROW_NUMBER() OVER (ORDER BY batch_id, sale_id) - 1 AS BIGINT) AS store_id
FROM (SELECT DISTINCT sale_id, batch_id FROM ticket_sales) AS s
"""

APPLY_DEFAULTS_SQL = """
SELECT sale_id, COALESCE(sale_date, DATE '1970-01-01' + CAST(floor(epoch_us(recorded_at) / 86400000000) AS INTEGER))
           AS sale_date,
       sale_date IS NULL AS defaulted
FROM (SELECT DISTINCT * FROM ticket_sales) AS s
"""
