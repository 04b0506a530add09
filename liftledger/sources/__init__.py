"""Warehouse readers, and writers for results and intermediate tables."""
