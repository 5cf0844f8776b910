"""Dockhand: Spark ETL and reporting for a purchasing data warehouse."""

__version__ = "0.1.0"
