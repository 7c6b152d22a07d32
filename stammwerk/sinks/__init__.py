"""Output sinks: atomic multi-dataset publication, delimited text, and keyed upserts."""
