"""Operators for preparing language-model training data: near-copies, mixing, scoring, packing, formats and filters."""
