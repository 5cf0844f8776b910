"""Change history for vendors and orders."""
