"""Readers: landed documents, nested batches and the raw zone."""
