"""Corpus operators for language-model training data: cleaning, deduplication, mixing and tokenizing."""
