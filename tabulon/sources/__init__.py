"""Reading, validating, staging and storing tables and models."""

from tabulon.sources.ingest import (
    SchemaMismatch,
    ingest_by_name,
    ingest_by_position,
    read_csv_header,
    read_csv_headerless,
    validate_by_name,
    validate_by_position,
)
from tabulon.sources.staging import model_or_fit, save_model, stored_or_build
from tabulon.sources.tables import read_stream_source, read_table, table_path

__all__ = [
    "SchemaMismatch",
    "ingest_by_name",
    "ingest_by_position",
    "model_or_fit",
    "read_csv_header",
    "read_csv_headerless",
    "read_stream_source",
    "read_table",
    "stored_or_build",
    "table_path",
    "validate_by_name",
    "validate_by_position",
    "save_model",
]
