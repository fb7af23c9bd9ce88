"""Summaries for dashboards and programme managers."""
