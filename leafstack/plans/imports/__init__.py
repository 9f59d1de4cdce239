"""Ingestion jobs that parse landing zone files and device messages into typed tables."""
