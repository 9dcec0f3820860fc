"""Scans of landed tables and API responses."""
