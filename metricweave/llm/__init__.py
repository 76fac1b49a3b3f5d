"""Operators for preparing language-model training data: scoring, cleaning, deduplication, mixing."""
