"""Jobs that export extracts, and jobs that validate and ingest files from external systems."""
