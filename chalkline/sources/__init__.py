"""Readers for input tables, raw topics and JSON exports, all using explicit schemas."""
