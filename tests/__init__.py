"""Tests for the dockhand library."""
