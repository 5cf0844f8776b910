"""Source data quality: referential integrity, dropped rows, profiling and duplicate vendors."""
