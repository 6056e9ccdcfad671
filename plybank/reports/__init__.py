"""Warehouse-wide reports: the main star schema queries and dashboard summaries."""
