"""plans of ledgerview."""
