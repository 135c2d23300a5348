"""Operators that prepare text corpora for training language models: tokenizing, de-duplication, archives,
extraction, quality rules and packing. Nothing else in the library depends on this package."""
