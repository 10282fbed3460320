"""Readers for the export formats and the versioned Parquet table store."""
