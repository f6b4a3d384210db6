"""Operators that prepare text corpora, conversations and embeddings for
training language models: language identification, near-duplicate removal,
decontamination, secret scans, scoring, packing, sharding and chat formatting."""
