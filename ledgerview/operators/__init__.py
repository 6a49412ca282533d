"""operators of ledgerview."""
