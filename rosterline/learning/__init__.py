"""Models trained on the flattened person table."""
