"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, mixing, sharding, tokenising and packing of documents."""
