"""Results do not depend on how Spark partitions the work."""

import pytest

from conftest import rows_of
from tramlytics import jobs

NAMES = ["ticket_sales_summary", "line_performance", "repeat_failure_vehicles", "ticket_sale_batches", "failure_dispatch"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_with_other_shuffle_partitions(spark, small, name):
    first = rows_of(getattr(jobs, name)(spark, small))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = rows_of(getattr(jobs, name)(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == first
