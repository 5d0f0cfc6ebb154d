"""Ingestion layer: validate incoming files, load them into the raw tables and record load audit metadata."""
