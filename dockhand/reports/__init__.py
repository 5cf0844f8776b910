"""Reporting tables over purchase orders and bills."""
