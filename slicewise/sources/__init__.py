"""Raw table schemas, readers and the store where jobs write their tables."""

from slicewise.sources.schemas import RAW_SCHEMAS, schema_of
from slicewise.sources.tables import RawTables, read_raw, read_raw_stream

__all__ = ["RAW_SCHEMAS", "RawTables", "read_raw", "read_raw_stream", "schema_of"]
