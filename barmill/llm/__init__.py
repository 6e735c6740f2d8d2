"""Preparing text corpora for language-model training: filter, deduplicate, score, search, pack."""
