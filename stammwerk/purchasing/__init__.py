"""Suppliers, purchase prices and sales prices."""
