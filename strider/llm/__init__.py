"""Preparation of language-model training data: filtering, near-duplicate search, archives,
token files, packing and sharding. Nothing outside this package imports it."""
