"""Readers for input tables and writers for stage tables and exports."""

from costtrace.sources.tables import SCHEMAS, Tables, read_csv, read_optional, read_table

__all__ = ["SCHEMAS", "Tables", "read_csv", "read_optional", "read_table"]
