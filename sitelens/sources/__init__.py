"""Typed table reads and the unified point-of-interest site table."""

from sitelens.sources.csv_lookups import load_csv
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import load_table, read_typed

__all__ = ["SCHEMAS", "load_csv", "load_table", "read_typed"]
