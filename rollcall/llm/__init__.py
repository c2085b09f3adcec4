"""Operators for preparing text corpora: extraction, tokens, quality, duplicates, packing, search."""
