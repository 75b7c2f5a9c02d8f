"""Parse raw hand-history logs into typed rows using Spark's built-in string functions."""
