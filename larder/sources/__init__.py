"""Table readers with declared schemas, and snapshot table sinks."""

from larder.sources.tables import SCHEMAS, Tables, as_tables, read_table

__all__ = ["SCHEMAS", "Tables", "as_tables", "read_table"]
