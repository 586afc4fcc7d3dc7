"""Operators that prepare web-scale text for language-model training."""
