"""Test helpers: small input tables, naive reference implementations and result comparisons."""
