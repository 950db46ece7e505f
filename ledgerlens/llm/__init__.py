"""Preparation of training data: language, quality, near-duplicates, tokens, packing, vectors."""
