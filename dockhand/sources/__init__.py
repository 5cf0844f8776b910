"""Readers and writers for source tables, databases, CSV files, stored tables and logs."""
