"""Incremental and streaming maintenance of profile and enriched-event tables."""
