"""Readers and writers: CSV exports, Parquet table folders, catalog and JDBC tables."""

from quarry.sources.files import read_csv_text, read_csv_typed, read_parquet_table, write_csv
from quarry.sources.tables import (
    BucketedTable,
    CatalogTable,
    JdbcTable,
    append_table,
    ensure_database,
    overwrite_jdbc,
    overwrite_keeping_definition,
    overwrite_table,
    read_jdbc,
    read_table,
    sql_over_views,
    write_table,
)

__all__ = [
    "BucketedTable",
    "CatalogTable",
    "JdbcTable",
    "append_table",
    "ensure_database",
    "overwrite_jdbc",
    "overwrite_keeping_definition",
    "overwrite_table",
    "read_csv_text",
    "read_csv_typed",
    "read_jdbc",
    "read_parquet_table",
    "read_table",
    "sql_over_views",
    "write_csv",
    "write_table",
]
