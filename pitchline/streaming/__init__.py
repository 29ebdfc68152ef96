"""Structured Streaming jobs: incremental refresh and upserted marts."""
