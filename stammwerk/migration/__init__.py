"""Migration scope selection, number assignment and load table generation for the target system."""
