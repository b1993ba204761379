"""Table I/O: declared schemas, folders, raw text exports and the versioned store."""
