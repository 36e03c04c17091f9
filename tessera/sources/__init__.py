"""Readers and writers: Parquet tables, CSV files and the declared feed schemas."""
from tessera.sources.schemas import (EPIDEMIOLOGY_SCHEMA, HOSPITALIZATIONS_SCHEMA,
                                     VACCINATIONS_SCHEMA, apply_schema_by_position)
from tessera.sources.tables import read_feed, read_table

__all__ = [
    
    "HOSPITALIZATIONS_SCHEMA", "VACCINATIONS_SCHEMA", "EPIDEMIOLOGY_SCHEMA",
    "apply_schema_by_position", "read_table", "read_feed",
]
