"""Data sources and sinks: raw files, cleaned files, warehouse tables and scratch space."""
