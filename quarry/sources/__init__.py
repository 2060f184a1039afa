"""Typed readers: raw tables, delimited text, JSON lines, LIBSVM and folders of files."""

from quarry.sources.tables import SCHEMAS, read_table, require_columns, table_path

__all__ = ["SCHEMAS", "read_table", "require_columns", "table_path"]
