"""Reading and writing: table schemas and readers, file listings and per-row file sinks, topics, versioned outputs."""
