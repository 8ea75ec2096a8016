"""Operators for preparing text corpora: tokens, duplicates, languages, packing and search."""
