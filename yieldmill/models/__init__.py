"""Warehouse models, organized by layer and defined as DataFrame transformations."""
