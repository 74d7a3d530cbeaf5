"""Preparation of language-model training data: search, scoring, duplicate removal, mixing, privacy and packing."""
