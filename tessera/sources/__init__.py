"""Input tables (declared schemas) and output sinks."""

from tessera.sources.sinks import export_csv, files_tag, newest_version, save_table
from tessera.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path", "save_table", "export_csv",
           "files_tag", "newest_version"]
