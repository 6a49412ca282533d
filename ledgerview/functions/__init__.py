"""functions of ledgerview."""
