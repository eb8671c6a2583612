"""Corpus preparation for language-model training: dedup, filtering, scanning, formatting, encoding and packing."""
