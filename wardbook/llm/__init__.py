"""Prepare text corpora for language model training: filter, deduplicate, mix, tokenize, pack.

Nothing else in the library depends on this package.
"""
