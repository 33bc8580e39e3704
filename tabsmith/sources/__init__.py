"""Readers and writers: Parquet tables, headed CSV, workbooks, state and models."""
