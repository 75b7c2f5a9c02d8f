"""Spark ETL and analytics for poker tournament hand histories, from raw logs to a star schema."""

__version__ = "0.1.0"
