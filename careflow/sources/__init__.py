"""Readers for the clinical tables: Parquet tables and headered CSV exports."""

from careflow.sources.tables import read_table

__all__ = ["read_table"]
