"""keyline sources."""
