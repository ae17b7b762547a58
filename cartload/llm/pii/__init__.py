"""Detect and redact personally identifiable information (PII) using only DataFrame and SQL functions."""
