"""Data quality reports on keys, duplicates, landed feeds and gaps in game histories."""
