"""Data sources: warehouse schemas, relational databases, files and the control table."""
