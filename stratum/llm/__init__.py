"""Preparation of text corpora for training language models: language
identification, deduplication, decontamination, quality rules, pseudonyms,
token counts, mixing and sharding, as operators over a documents table."""
