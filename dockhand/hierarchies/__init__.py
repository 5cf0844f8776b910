"""Bridge tables and validation for hierarchies that the source stores as adjacency lists."""
