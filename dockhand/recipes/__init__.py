"""Usage examples to start from when writing an entity or a job.

Each recipe applies one operator to full source tables and is tested like any other job.
"""
