"""Streaming jobs that update tables incrementally and tolerate out-of-order data and restarts."""
