"""Models trained on purchasing history."""
