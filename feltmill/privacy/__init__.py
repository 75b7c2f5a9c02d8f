"""Anonymize the star schema for sharing under the GDPR and measure residual re-identification risk."""
