"""Ingest tables from source databases and other stores into the lake."""
