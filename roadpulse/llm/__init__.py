"""Preparing text for model training: filtering, deduplication, scanning, tokenizing, sharding.

Nothing else in the library imports this package.
"""
