"""Spark jobs that inventory, extract, validate and prepare ERP master data for migration."""

__version__ = "0.1.0"
