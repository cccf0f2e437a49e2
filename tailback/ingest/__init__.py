"""Ingestion of raw responses into clean readings: publishing, parsing, validation and audits."""
