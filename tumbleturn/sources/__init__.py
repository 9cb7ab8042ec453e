"""Readers and writers for Parquet tables, CSV files, XLSX workbooks and published outputs."""
