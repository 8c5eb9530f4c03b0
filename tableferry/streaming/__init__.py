"""Structured Streaming pipelines that keep a target in sync until cutover."""
