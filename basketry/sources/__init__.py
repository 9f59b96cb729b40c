"""Readers and writers: named Parquet tables, basket text, crash release CSV, text sinks."""
