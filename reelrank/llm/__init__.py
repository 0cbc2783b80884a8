"""Operators for preparing language-model training data: filters, duplicates, tokens, mixing, sharding and chat text."""
