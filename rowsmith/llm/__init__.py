"""Operators for preparing language-model training data: extraction, scans, scoring, packing and similarity."""
