"""Readers and writers: Parquet/CSV/any Spark format, local or object-store paths."""
