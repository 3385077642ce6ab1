"""Models trained on reviews and descriptions."""
