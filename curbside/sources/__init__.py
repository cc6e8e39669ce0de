"""Table specs, readers and writers."""

from curbside.sources.tables import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    STORED_TABLES,
    TableSpec,
    Tables,
    open_tables,
)

__all__ = ["FEED_COLUMNS", "FEED_SCHEMA", "STORED_TABLES", "TableSpec", "Tables", "open_tables"]
