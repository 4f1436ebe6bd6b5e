"""Input readers, ingest of raw files and table sinks."""
