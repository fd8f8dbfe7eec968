"""Source tables: declared schemas, readers, conformance and sinks."""

from campaignlake.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from campaignlake.sources.tables import Tables, read_table, table_path

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "Tables", "read_table", "table_path"]
