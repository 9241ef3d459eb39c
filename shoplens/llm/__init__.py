"""Operators for preparing language-model training text: identify, clean, deduplicate, search and pack."""
