"""Readers for the telemetry tables (Parquet, JDBC, CSV) and the landing job."""

from cablescope.sources.tables import JdbcTables, Tables, read_jdbc, read_table

__all__ = ["JdbcTables", "Tables", "read_jdbc", "read_table"]
