"""DataFrame transforms over trip tables."""
