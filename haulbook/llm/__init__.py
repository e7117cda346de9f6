"""Prepare text corpora for language model training: scoring, cleaning, deduplication, mixing and archiving.

The package builds on the library's general operators. Nothing else in the library depends on it.
"""
