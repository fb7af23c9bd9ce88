"""Narrow projections of the answer records, for validating each rule in isolation."""
