"""Pipelines that combine sources, operators and sinks for full migrations and table maintenance."""
