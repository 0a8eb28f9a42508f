"""Readers and writers at the edges: Parquet tables, JSON posts and
documents, CSV/TSV training files, URL logs and JDBC databases."""
