"""Corpus preparation for language models: filtering, deduplication, search and tokenization."""
