"""Incremental jobs: streamed ingestion and upserted daily tables."""
