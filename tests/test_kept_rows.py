"""Jobs over the sales feed keep rows between steps as compressed columns, not as whole checkpointed rows."""

import glob

import pytest

from tramlytics import jobs
from tramlytics.sources.store import checkpoint_folder

NAMES = ["ticket_sale_batches", "ticket_sale_stream", "ticket_sale_stream_rowcheck", "ticket_sale_batches_rowcheck", "load_constrained_tables", "daily_close"]


@pytest.mark.parametrize("name", NAMES)
def test_no_rows_are_checkpointed(spark, small, name):
    checkpoint_folder(spark)
    files = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/rdd-*"
    before = set(glob.glob(files))
    getattr(jobs, name)(spark, small).collect()
    assert set(glob.glob(files)) == before
