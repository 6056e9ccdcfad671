"""Data sources and sinks: schemas, input tables, landing JSON and warehouse tables."""
