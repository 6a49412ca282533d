"""sources of ledgerview."""
