"""Preparing text corpora for language-model training: scans, filters, near-duplicates, mixing, sharding."""
