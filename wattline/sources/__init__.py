"""Readers and writers for meter tables, with declared schemas (nothing is inferred)."""

from wattline.sources.readers import (
    MESSAGE_SCHEMA,
    PROCESSED_SCHEMA,
    RAW_SCHEMA,
    STORED_SCHEMA,
    read_clean_readings,
    read_messages,
    read_processed,
    read_raw_readings,
    read_raw_table,
    read_stored,
    stream_messages,
    table_path,
)

__all__ = [
    "MESSAGE_SCHEMA", "PROCESSED_SCHEMA", "RAW_SCHEMA", "STORED_SCHEMA",
    "read_clean_readings", "read_messages", "read_processed", "read_raw_readings",
    "read_raw_table", "read_stored", "stream_messages", "table_path",
]
