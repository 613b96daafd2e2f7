"""Raw schemas, loaders and table writers."""

from nightledger.sources.raw import (
    RAW_SCHEMAS,
    load_csv,
    read_raw,
)
from nightledger.sources.tables import (
    read_table,
    write_partitioned,
    write_table,
)

__all__ = ["RAW_SCHEMAS", "load_csv", "read_raw",
           "read_table", "write_partitioned", "write_table"]
