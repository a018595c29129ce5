"""Source tables: declared schemas, batch and streaming readers, and stored tables."""
