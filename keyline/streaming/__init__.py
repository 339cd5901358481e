"""keyline streaming."""
