"""Sources: scanning the stored order tables and the insert-batch feed."""

from orderlens.sources.tables import (
    OrderTables,
    conform,
    from_rows,
    read_insert_batches,
    read_table,
    read_tables,
    tables_from_rows,
)

__all__ = [
    "OrderTables",
    "conform",
    "from_rows",
    "read_insert_batches",
    "read_table",
    "read_tables",
    "tables_from_rows",
]
