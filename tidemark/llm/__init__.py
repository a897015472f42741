"""Operators for preparing language-model training data from document tables."""
