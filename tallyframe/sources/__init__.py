"""Readers and writers: Parquet tables with declared schemas, stored pages, workspace folders."""
