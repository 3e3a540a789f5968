"""Readers of landed tables and API responses."""
