"""Structured Streaming ingestion of activity deliveries."""
