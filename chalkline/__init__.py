"""Spark jobs that turn school observations, surveys and improvement projects into reports."""

__version__ = "0.1.0"
