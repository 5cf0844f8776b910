"""Warehouse load: entity definitions, run execution, audit trail and post-load steps."""
