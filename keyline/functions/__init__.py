"""keyline functions."""
