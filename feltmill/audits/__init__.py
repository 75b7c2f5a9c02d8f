"""Audits that reconcile the archive, the replay and the star schema with each other and with the logs."""
