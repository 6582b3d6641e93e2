"""Incremental jobs: streaming talk time and call activity, the daily call-log upsert."""
