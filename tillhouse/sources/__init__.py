"""Data sources and sinks: delivery folders, Parquet extracts, warehouse tables and their snapshots."""
