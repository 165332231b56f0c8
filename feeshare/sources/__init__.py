"""Readers and writers: declared input schemas, scans, payload parsing, CSV
lookups, stage tables and the report file."""
