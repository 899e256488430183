"""Batch-ordered streams give the batch jobs' results however the feed is cut."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tramlytics import jobs
from tramlytics.sources.store import TableStore
from tramlytics.sources.tables import read_table

CASES = {
    "ticket_sale_stream": ("ticket_sales", "sale_id", jobs.ticket_sale_batches, "tickets"),
    "ticket_sale_stream_rowcheck": ("ticket_sales", "sale_id", jobs.ticket_sale_batches_rowcheck, "tickets"),
    "failure_dispatch_stream": ("vehicle_failures", "failure_id", jobs.failure_dispatch, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_rows_dealt_at_random_over_files(spark, small, tmp_path, name):
    table, key, batch_job, state = CASES[name]
    feed = f"{tmp_path}/feed/{table}.parquet"
    rows = read_table(spark, f"{small}/{table}.parquet", table)
    part = F.pmod(F.xxhash64(key, F.lit(5)), F.lit(3))
    job = getattr(jobs, name)
    # The second load also repeats the first; the third brings late rows of batches that have their verdicts.
    for wanted in (part == 0, part <= 1, part == 2):
        rows.where(wanted).coalesce(1).write.mode("append").parquet(feed)
        got = job(spark, small, feed_folder=f"{tmp_path}/feed", max_files_per_trigger=1)
    expected = batch_job(spark, small)
    assert rows_of(got, expected.columns) == rows_of(expected)
    store, batch_name = TableStore.for_source(spark, small), batch_job.__name__
    for stored in (table, state):
        if stored:
            columns = store.read(f"{name}/{stored}").columns
            assert rows_of(store.read(f"{name}/{stored}")) == rows_of(store.read(f"{batch_name}/{stored}"), columns)
