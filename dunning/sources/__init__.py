"""Readers for landed tables and page scans with run validation."""
