"""Monthly tables: loads add up, touch only months that gain rows, and show whole or not at all."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from conftest import rows_of
from tramlytics.operators import closing
from tramlytics.operators.estimates import ticket_demand_forecast, ticket_demand_forecast_accuracy
from tramlytics.sources.months import MonthlyTables
from tramlytics.sources.schemas import SCHEMAS
from tramlytics.sources.store import store_root
from tramlytics.sources.tables import Tables

D = dt.date


def at(*day):
    return dt.datetime(*day, 12, tzinfo=dt.timezone.utc)


SALES = [
    (1, 1, 1, 2, 1, D(2024, 1, 5), at(2024, 1, 5)),
    (1, 1, 1, 2, 1, D(2024, 1, 5), at(2024, 1, 5)),
    (2, 1, 1, 3, 1, D(2024, 2, 1), at(2024, 2, 1)),
    (3, 2, 1, 5, 1, D(2024, 1, 9), at(2024, 2, 2)),
]


@pytest.fixture
def tables(spark):
    return Tables.from_rows(spark, {
        "transit_lines": [(1, "N1")],
        "tickets": [(1, Decimal(2), 20, "standard", 100)],
        "ticket_sales": SALES,
        "ticket_checks": [(1, None, 1, D(2024, 2, 2), 4)],
    })


@pytest.fixture
def book(spark):
    return MonthlyTables(spark, f"{store_root(spark)}/closing-{uuid.uuid4().hex}", closing.CLOSED)


def paths(book, name):
    return {f.rsplit("/", 1)[0] for f in book.read(name).inputFiles()}


def test_each_load_restates_the_months_it_touches(book, tables):
    got = [tuple(r) for r in closing.close_days(book, tables, D(2024, 2, 1)).orderBy("load_date", "month").collect()]
    assert got == [
        (D(2024, 1, 31), D(2024, 1, 1), 1, 0, 4, 0),
        (D(2024, 2, 1), D(2024, 2, 1), 1, 0, 6, 0),
        (D(2024, 2, 2), D(2024, 1, 1), 1, 0, 14, 0),
        (D(2024, 2, 2), D(2024, 2, 1), 0, 1, 6, 4),
    ]


def test_a_repeated_load_changes_nothing(book, tables):
    assert closing.close(book, tables, D(2024, 2, 1)).count() == 2
    before = paths(book, "ticket_sales")
    assert closing.close(book, tables, D(2024, 2, 1)).count() == 0
    assert paths(book, "ticket_sales") == before
    closing.close(book, tables, D(2024, 2, 2), D(2024, 2, 1))
    assert len(paths(book, "ticket_sales") & before) == 1  # February's sales stay where they were


def test_a_failed_load_leaves_the_tables_as_they_were(book, tables, monkeypatch):
    closing.close(book, tables, D(2024, 2, 1))
    before = rows_of(book.read("ticket_sales"))

    def fail(*args, **kwargs):
        raise OSError("disk lost")

    with monkeypatch.context() as broken:
        broken.setattr(book.log, "commit", fail)
        with pytest.raises(OSError):
            closing.close(book, tables, D(2024, 2, 2), D(2024, 2, 1))
    assert rows_of(book.read("ticket_sales")) == before and book.read("ticket_checks").count() == 0
    assert closing.close(book, tables, D(2024, 2, 2), D(2024, 2, 1)).count() == 2


def test_back_test_knows_only_what_was_received_in_time(spark, tables):
    def forecasts(sales):
        changed = tables.with_table("ticket_sales", spark.createDataFrame(sales, SCHEMAS["ticket_sales"]))
        rows = ticket_demand_forecast_accuracy(changed, D(2024, 2, 1), D(2024, 3, 1)).collect()
        return {r.month: (r.actual, r.forecast) for r in rows}

    # January's second sale came in February: February's forecast cannot know it.
    assert forecasts(SALES) == {D(2024, 2, 1): (3, 0.3), D(2024, 3, 1): (0, 1.7)}
    later = (4, 3, 1, 60, 1, D(2024, 1, 20), at(2024, 2, 9))
    assert forecasts([*SALES, later])[D(2024, 2, 1)] == (3, 0.3)
    assert ticket_demand_forecast(tables, D(2024, 3, 1)).first().forecast_quantity == 1.7
