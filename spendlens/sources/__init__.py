"""Table sources and warehouse storage."""

from spendlens.sources.snapshot import Snapshot
from spendlens.sources.spec import TableSource, TableSpec
from spendlens.sources.table import Table
from spendlens.sources.warehouse import StoredFirst, Warehouse

__all__ = ["Snapshot", "StoredFirst", "Table", "TableSource", "TableSpec", "Warehouse"]
