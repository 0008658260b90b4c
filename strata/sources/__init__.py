"""Table specs, readers, delivered-file parsing and versioned table storage."""
