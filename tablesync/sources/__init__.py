"""I/O at the edges: input tables, NDJSON change files and the replica store."""
