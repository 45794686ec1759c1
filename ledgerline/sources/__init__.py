"""Readers and writers for the catalog, sales, users and change requests."""
