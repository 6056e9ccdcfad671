"""Batch jobs to build and maintain the warehouse: landing, raw, staging, star schema, exports."""
