"""Cleaning, de-duplicating and encoding text corpora for language-model training."""
