"""Readers for the catalogue tables: Parquet tables, CSV exports and raw text lines."""

from reelstats.sources.tables import TABLE_SCHEMAS, read_table, read_tables
