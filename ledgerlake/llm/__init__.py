"""Preparation of language-model training data: deduplication, filters, mixing, tokens, archives, chat format."""
