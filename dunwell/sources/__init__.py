"""Table sources (declared schemas, checked loading) and report sinks."""

from dunwell.sources.schemas import SCHEMAS
from dunwell.sources.sinks import export_report, read_report
from dunwell.sources.tables import SchemaMismatch, Tables, check_schema, load_table

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "check_schema", "export_report", "load_table", "read_report"]
