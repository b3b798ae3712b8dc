"""Table schemas, typed reads and snapshot writes."""

from .schemas import SCHEMAS, CORE_TABLES, PRIMARY_KEYS, FOREIGN_KEYS
from .tables import Tables, read_table, table_path, materialize, write_table

__all__ = ["SCHEMAS", "CORE_TABLES", "PRIMARY_KEYS", "FOREIGN_KEYS", "Tables",
           "read_table", "table_path", "materialize", "write_table"]
