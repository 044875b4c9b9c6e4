"""Incremental intake: an upsert-by-name comment table and restartable streaming jobs."""
