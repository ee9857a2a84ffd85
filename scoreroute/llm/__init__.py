"""Operators that clean, deduplicate, score and mix text corpora for language-model training."""
