"""Extracts: sanitized copies of the selected tables, together with manifests that describe them."""
