"""Preparation of text for language-model training: cleaning, deduplication,
decontamination, tokenisation and sharding of document tables."""
