"""Structured Streaming versions of the sales and catalog-change jobs."""
