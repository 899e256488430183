"""Each query with reference SQL returns what the SQL states, on clean and odd tables."""

import os

import duckdb
import pytest

from conftest import data_dir, rows_of, sorted_tuples
from tramlytics import jobs
from tramlytics.sources.schemas import SCHEMAS
from tramlytics.sql import reference_sql

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


def duck_rows(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return sorted_tuples(rel.select(*columns).fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, folder):
    folder = data_dir(folder)
    got = getattr(jobs, name)(spark, folder)
    assert rows_of(got) == duck_rows(folder, reference_sql()[name], got.columns)
