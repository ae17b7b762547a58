"""Ingestion and export jobs for SQL dumps, staged rows and relational databases."""
