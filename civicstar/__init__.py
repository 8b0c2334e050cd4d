"""civicstar: a PySpark library that turns raw city service-request exports into a star-schema
warehouse (silver table, calendar and member dimensions, request fact) and reports on it.

Every operator is a DataFrame-to-DataFrame transformation built from Spark's own expressions, so
Catalyst plans it, prunes columns and pushes filters into the Parquet scans.
"""

__version__ = "0.1.0"
