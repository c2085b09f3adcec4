"""Reusable table operators: ordered dedup, top-k slots, current year, contact pairs and column helpers."""
