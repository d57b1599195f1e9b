"""Declared schemas, readers and writers of the retail tables."""

from storecast.sources.schemas import (IDENTITY_COLUMNS, REQUIRED_COLUMNS, TABLE_DDL, TABLES,
                                       schema_of)
from storecast.sources.tables import Tables, read_table, table_path

__all__ = [
    "IDENTITY_COLUMNS", "REQUIRED_COLUMNS", "TABLE_DDL", "TABLES", "Tables",
    "read_table", "schema_of", "table_path",
]
