"""Raw-table readers and output-table writers."""

from depotflow.sources.sinks import TableStore
from depotflow.sources.tables import RAW_TABLES, Sources

__all__ = ["RAW_TABLES", "Sources", "TableStore"]
