"""Transit-operations analytics on Spark.

Reports, lookups, data-quality checks, bulk writes and stream jobs for a city
bus and tram operator, expressed as DataFrame plans over Parquet tables.
"""

from tramlytics.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
