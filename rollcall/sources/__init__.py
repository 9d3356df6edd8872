"""Readers and writers: Parquet tables, CSV folders, workbooks and JDBC."""
