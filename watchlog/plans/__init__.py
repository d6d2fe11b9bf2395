"""Composite jobs: profiles, enriched events, summaries and ready-to-run table jobs."""
