"""Operators that clean, score, deduplicate, mix and encode large text and embedding tables."""
