"""Source catalog metadata: inventories, sizes, keys, relationships, and table selection for extraction."""
