"""Sources and sinks: Parquet tables, CSV files, JDBC and the alert log."""

from lendpulse.sources.jdbc import read_jdbc
from lendpulse.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_jdbc", "read_table", "table_path"]
