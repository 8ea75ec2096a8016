"""Structured Streaming ingest of arriving price files into an upserted bars table."""
