"""keyline operators."""
