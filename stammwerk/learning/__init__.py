"""Suggest values for missing master data using models trained on existing data and evaluated on held-out rows."""
