"""Ingestion and streaming aggregates over arriving feed files."""
