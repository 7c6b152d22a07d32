"""Article deduplication: detect duplicates by code and by name, and merge them."""
