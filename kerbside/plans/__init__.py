"""Batch jobs for cleaning, exploration, and the star schema with its feeds and dashboards."""
