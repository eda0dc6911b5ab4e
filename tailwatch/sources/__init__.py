"""Readers for feed payloads, CSV lookup tables and directories of Parquet tables."""
