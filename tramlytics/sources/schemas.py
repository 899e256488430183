"""Declared schemas of the twelve raw tables.

Money is decimal(19,4), keys are 64-bit, dates carry no zone. The feeds
(ticket_sales, ticket_checks, vehicle_failures) are the tables that grow.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "transit_lines": _schema(("line_id", LongType()), ("line_name", StringType())),
    "stops": _schema(("stop_id", LongType()), ("stop_name", StringType())),
    "line_stops": _schema(
        ("line_stop_id", LongType()),
        ("line_id", LongType()),
        ("stop_id", LongType()),
        ("stop_order", IntegerType()),
    ),
    "timetables": _schema(
        ("timetable_id", LongType()),
        ("line_stop_id", LongType()),
        ("departure_time", StringType()),
        ("direction", StringType()),
    ),
    "vehicle_types": _schema(
        ("type_id", LongType()),
        ("description", StringType()),
        ("category", StringType()),
        ("seats", IntegerType()),
    ),
    "depots": _schema(
        ("depot_id", LongType()),
        ("depot_name", StringType()),
        ("address", StringType()),
        ("category", StringType()),
    ),
    "vehicles": _schema(
        ("vehicle_id", LongType()),
        ("type_id", LongType()),
        ("production_date", DateType()),
        ("last_inspection_date", DateType()),
        ("depot_ids", ArrayType(LongType(), True)),
    ),
    "employees": _schema(
        ("employee_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("pesel", StringType()),
        ("date_of_birth", DateType()),
        ("date_of_employment", DateType()),
        ("salary", MONEY),
        ("driver_license", StringType()),
        ("driver_line_ids", ArrayType(LongType(), True)),
        ("mechanic_specialization", StringType()),
        ("mechanic_depot_ids", ArrayType(LongType(), True)),
        ("inspector_languages", StringType()),
    ),
    "tickets": _schema(
        ("ticket_id", LongType()),
        ("price", MONEY),
        ("duration_minutes", IntegerType()),
        ("ticket_type", StringType()),
        ("total_number", IntegerType()),
    ),
    "ticket_sales": _schema(
        ("sale_id", LongType()),
        ("batch_id", LongType()),
        ("ticket_id", LongType()),
        ("quantity", IntegerType()),
        ("line_id", LongType()),
        ("sale_date", DateType()),
        ("recorded_at", TimestampType()),
    ),
    "ticket_checks": _schema(
        ("check_id", LongType()),
        ("inspector_id", LongType()),
        ("line_id", LongType()),
        ("check_date", DateType()),
        ("number_of_fines", IntegerType()),
    ),
    "vehicle_failures": _schema(
        ("failure_id", LongType()),
        ("batch_id", LongType()),
        ("vehicle_id", LongType()),
        ("mechanic_id", LongType()),
        ("report_date", DateType()),
        ("repair_date", DateType()),
        ("description", StringType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Two more tables, which only dispatch by specialization and vehicle availability read.
SCHEMAS |= {
    "specializations": _schema(("specialization_id", LongType()), ("specialization", StringType()), ("category", StringType())),
    "failure_updates": _schema(
        ("update_id", LongType()),
        ("failure_id", LongType()),
        ("updated_at", TimestampType()),
        ("repaired_at", TimestampType()),
    ),
}

# Columns that may hold null; every other column is required.
NULLABLE = {
    "vehicles": {"depot_ids"},
    "employees": {
        "driver_license",
        "driver_line_ids",
        "mechanic_specialization",
        "mechanic_depot_ids",
        "inspector_languages",
    },
    "ticket_sales": {"sale_date"},
    "ticket_checks": {"inspector_id"},
    "vehicle_failures": {"mechanic_id", "repair_date", "description"},
}


def key_column(table):
    """The identity column of a table: its first column."""
    return SCHEMAS[table].fieldNames()[0]
