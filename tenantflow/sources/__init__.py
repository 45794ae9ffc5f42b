"""Declared schemas and loaders for the platform's raw tables."""

from tenantflow.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
