"""Preparing text for language-model training: scoring, deduplicating,
cleaning, mixing, formatting, tokenizing and searching documents."""
