"""Operators for preparing text corpora: tokens, duplicates, personal data, languages, packing."""
