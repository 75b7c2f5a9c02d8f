"""Readers for logs and tables, and atomic writers that never publish partial results."""
