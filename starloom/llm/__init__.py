"""Preparation of training text: web records, duplicates, personal data, toxicity,
benchmark leaks, chat markup, source mixing, quality, embeddings and token counts."""
