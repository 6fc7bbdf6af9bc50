"""Preparing text corpora for language models: formatting, filtering, deduplication, tokens, packing and search."""
