"""Preparing text for language-model training: filtering, deduplication, privacy, tokens and packing.

Nothing else in ``tablesync`` imports this package.
"""
