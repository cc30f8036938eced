"""Preparing text for language-model training: filters, deduplication, search, archives."""
