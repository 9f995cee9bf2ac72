"""Segmentation, forecasting, scoring and recommendation models built on the enriched fact table."""
