"""Reusable DataFrame transformations for cleaning, enrichment, aggregation and validation."""
