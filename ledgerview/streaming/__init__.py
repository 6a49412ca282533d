"""streaming of ledgerview."""
