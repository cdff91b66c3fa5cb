"""Ingestion of downloaded pages and raw JSON lines into validated, deduplicated sessions."""
