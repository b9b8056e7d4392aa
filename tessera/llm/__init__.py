"""Corpus preparation for language-model training: cleaning, deduplication, encoding, packing."""
