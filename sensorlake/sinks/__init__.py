"""Writers: message topics, append-only indexes, keyed upsert logs and versioned tables."""
