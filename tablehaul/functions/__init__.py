"""Column expressions for text serialization, character set conversion and digests."""
